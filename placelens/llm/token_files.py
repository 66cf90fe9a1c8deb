"""Documents in flat token files that have no index.

Such a file holds token ids of fixed width, with an end-of-document id after
each document.  It is read in blocks of equal size.  Every block reports its
separators; a scan over the blocks' last separators and counts then says where
the first document of each block began and how many documents came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.files import open_store, spread
from placelens.session import new_work_dir

BLOCK_TOKENS = 4_000_000
_ENDS = "path string, block long, place long, begin long, end long, closed boolean"


def _block_ends(batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_tokens: int) -> Iterator[pa.RecordBatch]:
    """Where documents end in each block; ``begin`` is null where an earlier block holds it."""
    width = np.dtype(dtype).itemsize
    for batch in batches:
        for row in batch.to_pylist():
            store, path = open_store(row["path"])
            total, first = row["length"] // width, row["block"] * block_tokens
            with store.open_input_file(path) as file:
                data = file.read_at(width * min(block_tokens, total - first), width * first)
            ends = np.flatnonzero(np.frombuffer(data, dtype) == separator) + first
            begins, closed = np.append(-1, ends + 1), np.ones(len(ends), bool)
            if first + block_tokens >= total and (begins[-1] if len(ends) else first) < total:
                ends, closed = np.append(ends, total), np.append(closed, False)
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["path"]] * n, pa.string()), pa.array(np.full(n, row["block"])), pa.array(np.arange(n)),
                 pa.array(begins[:n], mask=np.arange(n) == 0), pa.array(ends), pa.array(closed)],
                [c.split()[0] for c in _ENDS.split(", ")])


def scan_token_files(spark: SparkSession, path: str, separator: int, dtype: str = "uint16", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path``, ``number`` in the file from 0, ``start``, ``n_tokens`` and ``closed``.

    ``start`` counts tokens from the beginning of the file and ``n_tokens``
    leaves out the separator.  Tokens after the last separator form a document
    that isn't ``closed``.  Two separators in a row enclose an empty document;
    an empty file has none.  Bytes that fill no whole token at the end of a
    file are ignored.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).select("path", "length").where(F.col("length") >= width)
    last_block = F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    folder = new_work_dir(spark, "token-files")
    (spread(blocks, F.lit(block_tokens * width))
     .mapInArrow(lambda batches: _block_ends(batches, separator, dtype, block_tokens), _ENDS).write.parquet(folder))
    ends = spark.read.parquet(folder)

    # One row per block: what it takes over from those before it.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = (ends.groupBy("path", "block").agg(F.max("end").alias("last_end"), F.count("*").alias("n"))
                  .select("path", "block", F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)).alias("carried"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    start = F.coalesce("begin", "carried")
    return (ends.join(taken_over, ["path", "block"])
            .select("path", (F.col("earlier") + F.col("place")).alias("number"), start.alias("start"),
                    (F.col("end") - start).alias("n_tokens"), "closed"))
