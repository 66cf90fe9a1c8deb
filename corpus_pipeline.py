"""From raw documents to packed training sequences, stage by stage.

``run`` applies the stages to the ``documents`` table.  Each stage's result is
written to shared storage and read again by the next, so a failed run loses no
finished stage and no stage is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from placelens.llm.jaccard import near_duplicates
from placelens.llm.packing import pack_documents
from placelens.llm.pseudonyms import pseudonymize, secret_key
from placelens.llm.quality import judge_quality
from placelens.llm.tiling import benchmark_leaks
from placelens.session import new_work_dir
from placelens.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``dropped``; rows without an id stay.

    The ids grow with the documents, so they are joined by a shuffle.
    """
    return docs.join(dropped.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return without(docs, judge_quality(docs, read_table(spark, tables_dir, "labels")).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the least id, and one row of it."""
    folder = new_work_dir(spark, "groups")
    near_duplicates(docs).write.parquet(folder)
    groups = spark.read.parquet(folder)
    kept = without(docs, groups.where("doc_id <> component_id"))
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(kept, repeated).unionByName(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without(docs, benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, which only the holder of the key can reverse."""
    return pseudonymize(docs, key=secret_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
