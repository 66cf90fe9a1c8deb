"""A reproducible shuffle that tells every row its shard and slot.

Rows are numbered in the order of a key, and a keyed permutation of these
numbers gives each row its place in the shuffled order.  Places are dealt out
in turn, so shards differ by at most one row.  The permutation can be undone,
so the number of the row in any slot is known without looking it up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.session import new_work_dir

ROUNDS = 8  #: an even number, so that both coordinates end where they began
_PART_BITS = 33  #: ``monotonically_increasing_id`` counts rows in the lower bits


def _divided(number: Column, by: int) -> Column:
    return F.call_function("div", number, F.lit(by))


def grid(size: int) -> tuple[int, int]:
    """Width and height of the nearly square grid that holds ``size`` numbers with less than a column to spare."""
    width = max(1, math.isqrt(max(size - 1, 0)) + 1)
    return width, max(1, -(-size // width))


def feistel(number: Column, size: int, key: str, undo: bool = False) -> Column:
    """A keyed one-to-one map of the cells of ``grid(size)``; each round shifts one coordinate by a hash of the other."""
    width, height = (F.lit(side).cast("long") for side in grid(size))
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    side = lambda turn: F.when(turn % 2 == 1, width).otherwise(height)
    shift = lambda other, turn: F.pmod(F.xxhash64(other, turn, F.lit(key)), side(turn))
    forward = lambda s, turn: pair(s["b"], F.pmod(s["a"] + shift(s["b"], turn), side(turn)))
    back = lambda s, turn: pair(F.pmod(s["b"] - shift(s["a"], turn), side(turn)), s["a"])
    turns = F.sequence(F.lit(ROUNDS), F.lit(1)) if undo else F.sequence(F.lit(1), F.lit(ROUNDS))
    start = pair(number.cast("long") % width, _divided(number.cast("long"), grid(size)[0]))
    return F.aggregate(turns, start, back if undo else forward, lambda s: s["b"] * width + s["a"])


def longest_walk(spark: SparkSession, size: int, key: str) -> int:
    """How often a number may leave the range before it comes back.

    Only cells beyond ``size`` are looked at, fewer than the square root of it.
    """
    width, height = grid(size)
    outside = spark.range(size, width * height)
    entered = outside.where(feistel(F.col("id"), size, key, undo=True) < size)
    steps = 0
    while not entered.isEmpty():
        entered = entered.select(feistel(F.col("id"), size, key).alias("id")).where(F.col("id") >= size)
        steps += 1
    return steps


def permuted(number: Column, size: int, key: str, walk: int, undo: bool = False) -> Column:
    """The place of ``number`` in a keyed shuffle of 0 to ``size - 1``, or with ``undo`` the number in that place.

    What leaves the range is mapped on until it is back, at most ``walk`` times.
    """
    step = lambda x: feistel(x, size, key, undo)
    return F.aggregate(F.sequence(F.lit(0), F.lit(walk)), number.cast("long"), lambda x, turn: F.when((turn == 0) | (x >= size), step(x)).otherwise(x))


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """``row``, a struct of all columns, and its ``number`` from 0 in the given order.

    Rows that agree in ``order`` follow a hash of all their columns, but for
    maps and variants, so the numbers don't depend on how the rows are stored.
    Sorting splits a frequent key over tasks, even if its rows are equal.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "numbered")
    hashed = [f.name for f in rows.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    quoted = lambda names: [F.col(f"`{name}`") for name in names]
    keys = [F.struct(*quoted(order)).alias("key"), F.xxhash64(*quoted(hashed)).alias("hash"), F.spark_partition_id().alias("source")]
    sort = ["key", "hash", "source"]
    (rows.select(F.struct(*quoted(rows.columns)).alias("row"), *keys)
     .repartitionByRange(*sort).sortWithinPartitions(*sort)
     .select("row", F.monotonically_increasing_id().alias("place")).write.parquet(folder))
    placed = spark.read.parquet(folder)
    part = F.shiftright("place", _PART_BITS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition.
    parts = (placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (placed.withColumn("part", part).join(F.broadcast(parts), "part")
            .select("row", (F.col("before") + F.col("place").bitwiseAND((1 << _PART_BITS) - 1)).alias("number")))


def shuffle_into_shards(rows: DataFrame, shards: int, order: list[str], key: str) -> DataFrame:
    """``rows`` with a random-looking ``shard`` and a ``slot`` in it, both from 0; columns of these names are replaced.

    The same rows, ``order`` and ``key`` give the same result however the rows
    are stored.  Shards differ by at most one row, and slots have no gaps.
    Rows with nulls in ``order`` come first in it; repeated rows each get a slot.
    """
    numbered = number_rows(rows, order)
    size = numbered.count()
    place = permuted(F.col("number"), size, key, longest_walk(rows.sparkSession, size, key))
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name.lower() not in ("shard", "slot")]
    return (numbered.withColumn("place", place)
            .select(*kept, (F.col("place") % shards).cast("int").alias("shard"), _divided(F.col("place"), shards).alias("slot")))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to a folder of its own, ``shard=<n>``, in files that follow the order of slots."""
    order = ["shard", "slot"]
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(folder)
