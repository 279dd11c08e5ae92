"""Named jobs over the stored tables.

Each job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the tables as Parquet. Jobs only declare plans; the caller
chooses the action (write, count, collect a small result).
"""
