"""Reading the input tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Parquet
carries its own schema, so Catalyst prunes nested columns and pushes filters
into the scan; JSON input goes through ``placelens.sources.json_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS = "posts"
POST_LINES = "post_lines"
CENSUS_TRACTS = "census_tracts"
STOP_TERMS = "stop_terms"
DOMAIN_SUFFIXES = "domain_suffixes"
PROFILE_REQUESTS = "profile_requests"
DRILLDOWN_REQUESTS = "drilldown_requests"

TABLE_NAMES = (POSTS, POST_LINES, CENSUS_TRACTS, STOP_TERMS, DOMAIN_SUFFIXES,
               PROFILE_REQUESTS, DRILLDOWN_REQUESTS)

#: The nested post record as the collector stores it.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("geo", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("place", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("statuses_count", T.LongType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("urls", T.ArrayType(T.StructType([
            T.StructField("expanded_url", T.StringType()),
        ]))),
    ])),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_posts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the posts table."""
    return read_table(spark, tables_dir, POSTS)


def read_posts_json(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Scan line-delimited post JSON under the fixed nested schema.

    Lines that are not posts come out with NULL fields and drop out at the
    country filter.  ``infer=True`` lets Spark infer the schema instead, which
    costs an extra pass and types fields from whatever the files hold (a file
    whose posts all have empty link lists then loses the link fields).
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    return reader.json(path) if infer else reader.schema(POST_SCHEMA).json(path)
