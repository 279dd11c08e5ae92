"""IP address text to a fixed-width key, as Spark expressions.

Addresses become 32 lower-case hex digits, IPv4 written as IPv4-mapped IPv6
(``::ffff:a.b.c.d``), so IPv4 and IPv6 sort and range-compare as plain
strings. Invalid text gives NULL.

Intermediate values are bound once with ``let`` (a one-element
``transform``), which keeps the expression linear in size: repeating a
sub-expression instead would make the plan grow with every reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import let

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
V4_MAPPED_PREFIX = "00000000000000000000ffff"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _v4_hex(s: Column) -> Column:
    """8 hex digits of a valid dotted IPv4 address; NULL otherwise (``s`` must be cheap)."""
    parts = F.split(s, r"\.")
    return F.when(s.rlike(IPV4_PATTERN), F.concat(
        *[F.lpad(F.lower(F.hex(parts[i].cast("int"))), 2, "0") for i in range(4)]))


def _expand_v6(s6: Column) -> Column:
    """32 hex digits of IPv6 text without a dotted tail; NULL when invalid."""
    def with_halves(halves):
        head = F.when(halves[0] == "", _empty()).otherwise(F.split(halves[0], ":"))
        tail = (F.when(F.size(halves) != 2, _empty()).when(halves[1] == "", _empty())
                .otherwise(F.split(halves[1], ":")))

        def with_head(h):
            def with_tail(t):
                n = F.size(h) + F.size(t)
                two = F.size(halves) == 2
                ok = (s6.rlike(r"^[0-9a-fA-F:]+$") & (F.size(halves) <= 2)
                      & F.forall(F.concat(h, t), lambda g: g.rlike(r"^[0-9a-fA-F]{1,4}$"))
                      & F.when(two, n <= 7).otherwise(n == 8))
                groups = F.when(two, F.concat(h, F.array_repeat(F.lit("0"), F.lit(8) - n), t)).otherwise(h)
                return F.when(ok, F.lower(F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")))
            return let(tail, with_tail)
        return let(head, with_head)
    return let(F.split(s6, "::", -1), with_halves)


def _v6_hex(s: Column) -> Column:
    """32 hex digits of IPv6 text (a dotted IPv4 tail allowed); NULL when invalid."""
    def with_tail(tail):
        def with_quad_hex(qh):
            rewritten = F.when(~F.contains(tail, F.lit(".")), s).when(
                qh.isNotNull(), F.concat(F.regexp_extract(s, r"^(.*:)[^:]*$", 1), F.substring(qh, 1, 4),
                                         F.lit(":"), F.substring(qh, 5, 4)))
            return let(rewritten, _expand_v6)
        return let(_v4_hex(tail), with_quad_hex)
    return let(F.regexp_extract(s, r"^.*:([^:]*)$", 1), with_tail)


def ip_hex(col: Column) -> Column:
    """The address as 32 lower-case hex digits, or NULL when it is not a valid address."""
    def body(s):
        return let(_v4_hex(s), lambda v4: F.when(s.isNull(), F.lit(None).cast("string"))
                   .when(v4.isNotNull(), F.concat(F.lit(V4_MAPPED_PREFIX), v4))
                   .when(F.contains(s, F.lit(":")), _v6_hex(s)))
    return let(col, body)


def with_ip_hex(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the address in column ``src`` as 32 hex digits (NULL if invalid)."""
    return df.withColumn(out, ip_hex(F.col(src)))


def is_private_hex(h: Column) -> Column:
    """Loopback, private, link-local or unique-local; NULL for NULL."""
    def body(x):
        o = F.substring(x, 25, 8)
        private_v4 = (F.startswith(o, F.lit("7f")) | F.startswith(o, F.lit("0a")) | F.startswith(o, F.lit("ac1"))
                      | F.startswith(o, F.lit("c0a8")) | F.startswith(o, F.lit("a9fe")))
        private_v6 = ((x == F.lit("0" * 31 + "1")) | F.substring(x, 1, 3).isin("fe8", "fe9", "fea", "feb")
                      | F.substring(x, 1, 2).isin("fc", "fd"))
        return F.when(x.isNotNull(), F.when(F.startswith(x, F.lit(V4_MAPPED_PREFIX)), private_v4)
                      .otherwise(private_v6))
    return let(h, body)
