"""Parsing the collector's raw JSON lines.

Each line is parsed once, strictly, into Spark's VARIANT type: the line is
wrapped in ``[ ]`` so that a cut-off object or trailing text makes the whole
parse fail instead of being silently ignored.  Fields are then read out by
path with explicit types, one field at a time, so a single odd field becomes
NULL without hiding the rest of the post.  Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of a parsed post line, in order.
POST_LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("has_geo", T.BooleanType()),
    T.StructField("place_full_name", T.StringType()),
    T.StructField("place_country", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("urls", T.ArrayType(T.StringType())),
])

#: Explicit path and type of every field read from a post document.
POST_FIELDS = {
    "id": ("$[0].id", "bigint"),
    "created_at": ("$[0].created_at", "string"),
    "text": ("$[0].text", "string"),
    "place_full_name": ("$[0].place.full_name", "string"),
    "place_country": ("$[0].place.country", "string"),
    "followers_count": ("$[0].user.followers_count", "string"),
    "statuses_count": ("$[0].user.statuses_count", "string"),
    "urls": ("$[0].entities.urls", "array<struct<expanded_url:string>>"),
}

# 'Mon Mar 02 06:46:33 +0000 2026' without its day name.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

#: Put behind each line as a second array element.  It is only found there if
#: the line is one whole value, since the parser stops at the first closed array.
END_MARK = "end of line"
REASONS = ("empty", "malformed", "notice", "not_post", "post")


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``__doc`` (the parsed line as VARIANT) and ``reason`` to every line.

    Reasons: 'empty' (only white space), 'malformed' (not one complete JSON
    object), 'notice' (an object with a top-level 'delete' or 'limit'),
    'not_post' (another object without an integer top-level id) and 'post'.
    """
    line = F.col(line_col)
    doc = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f', "{END_MARK}"]')))
    lines = lines.withColumn("__doc", doc)
    doc = F.col("__doc")
    one_object = (doc.isNotNull()
                  & line.rlike(r"^[ \t\r\n]*\{")
                  & F.coalesce(F.try_variant_get(doc, "$[1]", "string") == END_MARK, F.lit(False))
                  & F.try_variant_get(doc, "$[2]", "variant").isNull())
    id_type = F.schema_of_variant(F.try_variant_get(doc, "$[0].id", "variant"))
    is_notice = (F.try_variant_get(doc, "$[0].delete", "variant").isNotNull()
                 | F.try_variant_get(doc, "$[0].limit", "variant").isNotNull())
    has_id = F.coalesce(id_type == "BIGINT", F.lit(False))
    reason = (F.when(line.rlike(r"^\s*$"), "empty")
              .when(~one_object, "malformed")
              .when(is_notice, "notice")
              .when(has_id, "post")
              .otherwise("not_post"))
    return lines.withColumn("reason", reason).withColumn("__is_post", one_object & has_id)


def _post_columns(doc: Column, is_post: Column) -> list[Column]:
    def field(name: str) -> Column:
        path, type_name = POST_FIELDS[name]
        return F.try_variant_get(doc, path, type_name)

    def count(name: str) -> Column:
        # An integer token, or a quoted string of decimal digits; 2.0, "1.5"
        # and anything else give NULL.
        path, _ = POST_FIELDS[name]
        value = F.try_variant_get(doc, path, "variant")
        kind = F.schema_of_variant(value)
        text = F.try_variant_get(value, "$", "string")
        return (F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
                .when((kind == "STRING") & text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint")))

    created = field("created_at")
    created_at = F.try_to_timestamp(F.substring(created, 5, 1 << 20),
                                    F.lit(CREATED_AT_FORMAT))
    geo = F.try_variant_get(doc, "$[0].geo", "variant")
    has_geo = geo.isNotNull() & ~F.is_variant_null(geo)
    urls = F.coalesce(F.transform(field("urls"), lambda u: u["expanded_url"]),
                      F.array().cast("array<string>"))
    cols = {
        "id": field("id"),
        "created_at": created_at,
        "text": field("text"),
        "has_geo": has_geo,
        "place_full_name": field("place_full_name"),
        "place_country": field("place_country"),
        "followers_count": count("followers_count"),
        "statuses_count": count("statuses_count"),
        "urls": urls,
    }
    return [F.when(is_post, c).alias(name) for name, c in cols.items()]


def deleted_id() -> Column:
    """The post that a line of ``classify_lines`` asks to delete, else NULL; a post is never a delete notice."""
    path = "$[0].delete.status.id"
    named = F.schema_of_variant(F.try_variant_get("__doc", path, "variant")) == "BIGINT"
    return F.when((F.col("reason") == "notice") & ~F.col("__is_post") & named, F.try_variant_get("__doc", path, "bigint"))


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Every line with its reason and, for objects with an integer id, the typed post fields.

    An object with an id and a ``limit`` or ``delete`` field is a post and a notice.

    Non-post lines keep NULL in every post column.  ``deleted_id`` is the post
    that a delete notice names.
    """
    classified = classify_lines(lines)
    is_post = F.col("__is_post")
    return classified.select(
        F.col("file"), F.col("line_no").cast("long").alias("line_no"),
        *_post_columns(F.col("__doc"), is_post), F.col("line"), F.col("reason"), deleted_id().alias("deleted_id"))


def post_rows(parsed: DataFrame) -> DataFrame:
    """The post rows of ``parse_post_lines`` output, in the ingested schema."""
    return parsed.where(F.col("id").isNotNull()).select(*POST_LINE_SCHEMA.fieldNames())


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """The other lines of ``parse_post_lines`` output, with file, line_no, line and reason."""
    return parsed.where(F.col("reason") != "post").select("file", "line_no", "line", "reason")


def read_posts(lines: DataFrame) -> DataFrame:
    """One row per line; post columns filled only for post lines.

    Mirrors a plain JSON scan of the collector files, where a bad line gives an
    empty row, but under a fixed schema so a file whose posts all have empty
    link lists still types ``urls`` as ``array<string>``.
    """
    parsed = parse_post_lines(lines)
    return parsed.select(*[c for c in POST_LINE_SCHEMA.fieldNames() if c != "created_at"])


def ingest_post_lines(lines: DataFrame) -> DataFrame:
    """Typed post rows of the post lines only; other lines give no row."""
    return post_rows(parse_post_lines(lines))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The lines that are not posts, with file, line_no, text and reason."""
    return quarantine_rows(parse_post_lines(lines))


def ingest_to_store(lines: DataFrame, store, posts_table: str = "posts",
                    quarantine_table: str = "quarantine") -> DataFrame:
    """Parse the lines once and store the posts and the quarantined lines.

    Both tables come from one persisted parse, so each line is parsed once;
    a lost block is re-parsed from the lines.  A rerun over the same lines
    writes the same rows as a new version.
    """
    from pyspark import StorageLevel

    parsed = parse_post_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(post_rows(parsed), posts_table, sort_by=["file", "line_no"])
        store.write(quarantine_rows(parsed), quarantine_table, sort_by=["file", "line_no"])
    finally:
        parsed.unpersist()
    return store.read(posts_table)


def bad_line_report(lines: DataFrame) -> DataFrame:
    """Lines and distinct files per reason, over every line (post lines too)."""
    return (classify_lines(lines)
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("file").alias("files")))


# --- raw files ------------------------------------------------------------------

FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.jsonl", "lineSep": "\n"}
FILE_COLUMNS = ["value", "_metadata.file_path", "_metadata.file_block_start"]


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``line_no`` and ``line`` of all ``.jsonl`` files below a folder."""
    return numbered_lines(spark.read.options(**FILE_OPTIONS).text(folder).select(*FILE_COLUMNS), folder)


def numbered_lines(lines: DataFrame, folder: str) -> DataFrame:
    """``file`` (below ``folder``), ``line_no`` from 1 and ``line`` for lines with ``FILE_COLUMNS``.

    Large files are read in blocks by several tasks.  One small row per block
    tells how many lines stand before it.
    """
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    root = lines.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    placed = lines.select(F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("file"), F.col("file_block_start").alias("block"),
                          F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return placed.join(blocks, ["file", "block"]).select("file", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")
