"""eventlens: multi-tenant behavioural event analytics on Apache Spark.

The library turns raw ingest requests into validated events, keeps profiles
and their histories, evaluates computed attributes, builds segments and
reports, and fires trigger rules, in batch and as Structured Streaming jobs.
Every public function takes and returns Spark DataFrames; nothing collects
event or profile data to the driver.
"""

from eventlens.model import KEY, NOW_MS, DAY_MS

__all__ = ["KEY", "NOW_MS", "DAY_MS"]
