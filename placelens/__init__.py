"""placelens: per-place analytics of place-tagged social posts on Spark.

The library turns collected posts into per-place metrics (reading grade, post
length, follower and status counts), ranked keyword, hashtag and linked-domain
lists, and joins them with census income and population for city profiles and
state drill-downs.  Every operator is a function from DataFrames to DataFrames
built from Spark's own expressions, so Catalyst plans, prunes and distributes
the work; only small, bounded inputs (the stop list of fixed size, the list of
collection days, model coefficients) reach the driver.

Layout:

* ``functions`` - Column expressions shared by the operators (text
  normalisation, grade parts, hashtag and host extraction, place tests).
* ``sources`` - readers and writers: the parquet tables, the collector's JSON
  lines, and a versioned table store with keyed upserts.
* ``operators`` - the DataFrame operators, one module per theme.
* ``plans`` - whole jobs: the batch place-tables run, daily upserts, and one
  entry function per named query taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the place tables, hashtag
  and domain counts, de-duplication and windowed trending hashtags.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
