"""Ingest decoding: addresses, pixels, validation and dead letters on rows built by the tests."""

from __future__ import annotations

import ipaddress
import json

from pyspark.sql import functions as F

from eventlens.functions.ip import ip_hex, is_private_hex

ADDRESSES = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "01.2.3.4", "1.2.3", "10.0.0.1", "172.16.5.4",
             "172.32.0.1", "192.168.1.1", "169.254.1.1", "127.0.0.1", "::1", "::", "fe80::1", "febf::1",
             "fec0::1", "fc00::1", "fd12:3456::9", "2001:db8::1", "2001:db8:0:0:0:0:0:1", "1:2:3:4:5:6:7:8",
             "1:2:3:4:5:6:7:8:9", "1::2::3", "::ffff:10.0.0.1", "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4",
             "gggg::1", "12345::", "", " 1.2.3.4", "1.2.3.4, 5.6.7.8", "2001:DB8::A", "1:2:3:4:5:6:7::"]


def _expected(a):
    try:
        ip = ipaddress.ip_address(a)
    except ValueError:
        return None, None
    if "%" in a:
        return None, None
    if ip.version == 4:
        h = "00000000000000000000ffff" + ip.packed.hex()
        private = ip.is_loopback or ip.is_link_local or any(ip in ipaddress.ip_network(n) for n in
                                                            ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"))
    else:
        h = ip.packed.hex()
        private = (a and (ip == ipaddress.ip_address("::1") or ip in ipaddress.ip_network("fe80::/10")
                          or ip in ipaddress.ip_network("fc00::/7")))
        if h.startswith("00000000000000000000ffff"):
            v4 = ipaddress.ip_address(bytes.fromhex(h[24:]))
            private = v4.is_loopback or v4.is_link_local or any(v4 in ipaddress.ip_network(n) for n in (
                "10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"))
    return h, bool(private)


def test_ip_hex_matches_python(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "a string")
    got = df.select("a", ip_hex(F.col("a")).alias("h")).select("a", "h", is_private_hex(F.col("h")).alias("p"))
    for r in got.collect():
        assert (r.h, r.p) == _expected(r.a), r.a


def _geo_key(x):
    return x[0], json.dumps({k: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v
                             for k, v in x[1].items()}, sort_keys=True)
