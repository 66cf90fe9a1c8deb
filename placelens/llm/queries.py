"""The corpus operators applied to the standard tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.jaccard import near_duplicates
from placelens.llm.license_scan import scan_licenses
from placelens.llm.maxent import score_texts
from placelens.llm.packing import pack_documents
from placelens.llm.pseudonyms import pseudonymize, secret_key
from placelens.llm.quality import judge_quality
from placelens.llm.shuffle import shuffle_into_shards
from placelens.llm.tiling import benchmark_leaks
from placelens.llm.url_rules import judge_urls
from placelens.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality counts and whether the risk-controlled rules keep it."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced by linked pseudonyms."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("text").alias("original"), "text")
    return pseudonymize(docs, key=secret_key()).select("doc_id", "text", (F.col("text") != F.col("original")).alias("changed"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or with its parts reordered."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates that it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens stand in sequences of 4096, neighbours on the Hilbert curve together; ids as checksums."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them."""
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read_table(spark, tables_dir, "documents"), held_out(F.col("doc_id")))
    return scores.withColumn("held_out", F.coalesce(held_out(F.col("doc_id")), F.lit(False)))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle over 40 shards of equal numbers."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    sharded = shuffle_into_shards(docs, shards=40, order=["doc_id"], key="documents")
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
