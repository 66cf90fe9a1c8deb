"""Words that are spelled alike: neighbours by one letter, and the common form of each.

All words form a trie whose edges are rows.  A search state says how far a word
is spelled, which node of the trie it is at, and that it has made its one edit.
States walk down the trie level by level, by joins with the edges, until
they arrive at other words.

An edit leaves one half of a word as it was.  So each word is spelled forwards
and backwards, and only makes edits in the second half of either, where nodes
have few branches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.llm.word_arrays import latin_letters, word_arrays
from placelens.session import new_work_dir

#: Longer words are few; they would have too many long beginnings.
TRIE_LETTERS = 32
END = " "  #: ends each word in the trie


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words, _ in word_arrays(batch.column("text"), latin_letters, slice_bytes=16_000_000):
            counted = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays([pc.ascii_lower(counted.field("values")), counted.field("counts")], ["word", "n"])


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """Words of Latin letters (A-Z, a-z, U+00C0 to U+00FF), A-Z as a-z, with their number ``n`` in all texts."""
    counts = docs.select("text").mapInArrow(_batch_counts, "word string, n long")
    return (counts.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _letter(text: str, at: Column) -> Column:
    return F.substring(text, at + 1, F.lit(1))


def _bit(letter: Column) -> Column:
    """One of 64 bits for a letter; letters may share one, which only lets some states live a level longer."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _one_edit_apart(words: DataFrame, folder: str) -> DataFrame:
    """Pairs (``a``, ``b``) of words of up to ``TRIE_LETTERS`` letters, each in one direction, perhaps repeated."""
    spark, at = words.sparkSession, F.col("at")
    # Words spelled backwards have a root of their own, as they begin with a mark too.
    spelled = words.select(F.explode(F.array(F.concat("word", F.lit(END)), F.concat(F.lit(END), F.reverse("word"), F.lit(END)))).alias("word"))
    backwards = F.col("word").startswith(END)
    # A node is known by the letters that lead to it.
    paths = (spelled.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("at"))
             .select("word", "at", F.substring("word", F.lit(1), at).alias("node"), _letter("word", at).alias("letter")))
    # An edge that only one word takes holds that word, so nothing needs to walk on from it.
    (paths.groupBy("node", "letter").agg(F.count("*").alias("n"), F.min("word").alias("first"), F.bit_or(_bit(_letter("word", at + 1))).alias("next"))
     .select("node", "letter", "next", F.when(F.col("n") == 1, F.col("first")).alias("only")).write.parquet(f"{folder}/edges"))
    edges = spark.read.parquet(f"{folder}/edges")

    def lives(to: Column) -> Column:
        """Whether a word can go on from the edge: the only word there ends alike, or the next letter may follow."""
        rest = lambda text, start: F.substring(text, start + 1, F.lit(TRIE_LETTERS + 2))
        return F.when(F.col("only").isNotNull(), rest("only", F.length("node") + 1) == rest("word", to)).otherwise(
            F.col("next").bitwiseAND(_bit(_letter("word", to))) != 0)

    child = F.concat("node", "letter").alias("node")
    # The edit: another letter comes in before the next one or in its place.  The
    # partner finds what is left out, and of two letters the smaller one is replaced.
    half = F.floor((F.length("word") - 1) / 2) + backwards.cast("int")
    own = F.col("own")
    states = (paths.where(at >= half).withColumnRenamed("letter", "own").join(edges.where(F.col("letter") != END), "node")
              .where(F.col("letter") != own)
              .withColumn("to", F.explode(F.when((own != END) & (F.col("letter") > own), F.array(at, at + 1)).otherwise(F.array(at))))
              .where(lives(F.col("to"))).select("word", F.col("to").alias("at"), child, "only"))
    level = 0
    while True:
        states.write.parquet(f"{folder}/states/level={level}")
        walking = spark.read.parquet(f"{folder}/states/level={level}").where("only is null")
        if walking.isEmpty():
            break
        level += 1
        states = (walking.drop("only").withColumn("letter", _letter("word", at)).join(edges, ["node", "letter"])
                  .where(lives(at + 1)).select("word", (at + 1).alias("at"), child, "only"))
    plain = lambda c: F.when(backwards, F.reverse(F.trim(c))).otherwise(F.trim(c))
    return spark.read.parquet(f"{folder}/states").where("only is not null").select(plain("word").alias("a"), plain("only").alias("b"))


def _long_words_one_edit_apart(words: DataFrame) -> DataFrame:
    """The same for pairs with a longer word, which share their first or second half exactly."""
    length = F.length("word")
    halves = words.where(length >= TRIE_LETTERS).select("word", F.explode(F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)))).alias("half"))
    keyed = halves.select("word", F.explode(F.array(
        F.xxhash64(F.lit(0), "half", F.substring("word", F.lit(1), F.col("half"))),
        F.xxhash64(F.lit(1), "half", F.substring("word", -F.col("half"), F.col("half"))))).alias("key"))
    other = keyed.select(F.col("word").alias("other"), "key")
    return keyed.join(other, "key").where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)).select("word", "other")


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of distinct words, both ways round, that differ by one letter left out, put in or replaced.

    ``words`` has a column ``word``.  It is read several times; store it first if it is costly.
    """
    spark, folder = words.sparkSession, new_work_dir(words.sparkSession, "spelling")
    words = words.select("word").where("word is not null")
    found = _one_edit_apart(words.where(F.length("word") <= TRIE_LETTERS), folder).union(_long_words_one_edit_apart(words))
    return found.union(found.select("b", "a")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that is reached from it by going on from form to form.

    A form is at least twice as common as the word, so chains are short.  Each
    step doubles the distance and is written to shared storage.
    """
    spark, folder = forms.sparkSession, new_work_dir(forms.sparkSession, "roots")
    roots, step = forms.select("word", F.col("form").alias("root"), F.lit(False).alias("done")), 0
    while True:
        roots.write.parquet(f"{folder}/{step}")
        roots = spark.read.parquet(f"{folder}/{step}")
        if roots.where("not done").isEmpty():
            return roots.select("word", "root")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"), F.col("done").alias("next_done"))
        roots = (roots.join(onward, "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root"), F.coalesce("next_done", F.lit(True)).alias("done")))
        step += 1


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the documents that isn't rare, with its common form.

    Returns ``word``, its count ``n``, the number ``n_near`` of words one letter
    away, ``form``, the most common of these if it is at least ``ratio`` times
    as common as the word, with its count ``form_n``, and ``root``, where going on from form
    to form ends.  Ties go to the first word in code-point order.

    Null and empty texts have no words.  Repeated rows count each time.
    Further columns are ignored.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as common, so that they end")
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "words")
    count_words(docs, min_letters, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = (neighbours(words).join(words.select(F.col("word").alias("b"), "n"), "b")
            .groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), F.col("b").alias("word"))).alias("best")))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    (words.join(near, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
             F.when(is_form, -F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    return (forms.join(follow_forms(forms.where("form is not null")), "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
