"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and the start of a path and holds for that host and all
its subdomains.  Written with the host's labels reversed, a rule is a string
prefix, that is an interval of sorted keys, and two such intervals are either
nested or apart.  Rules and URLs are sorted together; at every URL the rules
still open are those on the stack of the last rule that began before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.session import new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands between host and path in a key; sorts before every printable character.
BREAK = "\x01"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule key with the stack of rules open where it begins, outermost first.

    Rules with a null part or an empty host are left out.  Of two rules for
    the same host and path, ``block`` wins.
    """
    keyed = (rules.where("host <> '' and path is not null and verdict is not null")
             .select(F.concat(F.array_join(_reversed_labels(F.col("host")), "."), F.lit(BREAK), "path").alias("key"),
                     F.concat("host", "path").alias("rule"), "verdict")
             .groupBy("key").agg(F.first("rule").alias("rule"), F.max("verdict").alias("verdict")))
    starts = keyed.select(F.col("key").alias("inner_key"), F.explode(F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", 1, n))).alias("key"))
    return (starts.join(keyed, "key")
            .groupBy(F.col("inner_key").alias("key"))
            .agg(F.sort_array(F.collect_list(F.struct("key", "rule", "verdict"))).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``.  The rule with the longest host wins, then the longest path.
    A page without a fitting rule gets ``default`` and a null ``rule``.  Null or
    broken URLs have an empty host and path and fit no rule.  Repeated rows
    come back as often as they went in.
    """
    spark = pages.sparkSession
    urls = (pages.groupBy("page_id", "url").agg(F.count("*").alias("copies"))
            .select("page_id", "copies", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    labels = _reversed_labels(F.col("host"))
    # One key for the host itself and for each domain above it.
    depths = F.when(F.col("host") != "", F.sequence(F.lit(1), F.size(labels)))
    probes = (urls.select("*", F.explode_outer(depths).alias("depth"))
              .withColumn("key", F.concat(F.array_join(F.slice(labels, F.lit(1), F.col("depth")), "."), F.lit(BREAK), "path")))
    events = (probes.unionByName(rule_stacks(rules), allowMissingColumns=True)
              .withColumn("is_url", F.col("stack").isNull())
              .repartitionByRange("key", "is_url", "page_id")
              .withColumn("part", F.spark_partition_id()))
    # Partition numbers must hold for both uses below, so the sorted keys are stored.
    folder = new_work_dir(spark, "url-rules")
    events.write.parquet(folder)
    events = spark.read.parquet(folder)

    # The stack that each partition takes over: the last one of any earlier partition.
    last_stacks = events.groupBy("part").agg(F.max_by("stack", F.when(~F.col("is_url"), F.col("key"))).alias("last_stack"))
    taken_over = last_stacks.select("part", F.last("last_stack", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.filter("open", lambda r: F.startswith(F.col("key"), r["key"]))
    judged = (events.withColumn("latest", F.last("stack", ignorenulls=True).over(sweep))
              .where("is_url").join(taken_over, "part", "left")
              .withColumn("open", F.coalesce("latest", "carried"))
              .withColumn("fit", F.try_element_at(fitting, F.lit(-1))))
    return (judged.groupBy("page_id", "url")
            .agg(F.first("host").alias("host"), F.first("path").alias("path"), F.first("copies").alias("copies"),
                 F.max(F.when(F.col("fit").isNotNull(), F.struct("depth", "fit.rule", "fit.verdict"))).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .drop("copy"))
