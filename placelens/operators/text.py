"""Per-post text jobs: ASCII text, length, words, grade, hashtags and terms.

Each job adds columns to the rows of ``us_posts`` with Spark expressions from
``placelens.functions``; nothing leaves the JVM and no row is sent to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens import functions as PF


def ascii_text(posts: DataFrame) -> DataFrame:
    t = PF.ascii_only(F.col("text"))
    return posts.select("id", "place", t.alias("ascii_text"), F.lower(t).alias("lower_text"))


def post_lengths(posts: DataFrame) -> DataFrame:
    return posts.select("id", "place", PF.text_length(F.col("text")).alias("text_length"))


def post_word_counts(posts: DataFrame) -> DataFrame:
    return posts.select("id", "place", PF.word_count(F.col("text")).alias("n_words"))


def with_grade(df: DataFrame, text_col: str = "text", out: str = "grade_tenths") -> DataFrame:
    """Add ``out``: the Flesch-Kincaid grade of ``text_col`` in whole tenths.

    The word string and the counts are separate projections.  Inside one
    CASE WHEN Spark would not share them between branches and would rebuild
    the string for every count.
    """
    keep = [F.col(c) for c in df.columns]
    wo, s, w, y = (F.col(f"__g_{k}") for k in ("wo", "s", "w", "y"))
    text = F.col(text_col)
    staged = (df.select(*keep, PF.words_only(text).alias("__g_wo"),
                        PF.sentence_count(text).alias("__g_s"))
              .select(*keep, "__g_s", PF.word_total(wo).alias("__g_w"),
                      PF.syllable_total(wo).alias("__g_y")))
    return staged.select(*keep, PF.grade_from_counts(w, s, y).alias(out))


def post_grades(posts: DataFrame) -> DataFrame:
    graded = with_grade(posts.select("id", "place", "text")).drop("text")
    return graded.withColumn("grade", F.col("grade_tenths") / F.lit(10.0))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """One row per post row and distinct tag."""
    return posts.select("id", "place",
                        F.explode(PF.hashtags(PF.ascii_lower(F.col("text")))).alias("tag"))


# --- stop list -----------------------------------------------------------

def stop_list(stop_terms: DataFrame) -> DataFrame:
    """Normalised stop entries: trimmed, lower-cased, apostrophes deleted, distinct.

    ``single_word`` marks entries that are one run of a-z and 0-9; those also
    split phrases during term extraction.
    """
    term = F.regexp_replace(F.lower(F.regexp_replace(F.col("term"), r"^\s+|\s+$", "")), "'", "")
    return (stop_terms.select(term.alias("term")).where(F.col("term") != "").distinct()
            .withColumn("single_word", F.col("term").rlike(r"^[a-z0-9]+$")))


def stop_word_pattern(stop_terms: DataFrame) -> str | None:
    """The whole-word pattern of the single-word stop entries.

    The stop list is a table of fixed size.  Compiled into a pattern, it needs
    no join per row.
    """
    words = stop_list(stop_terms).where("single_word").select("term").collect()
    return PF.stop_word_pattern([r["term"] for r in words])


def with_terms(df: DataFrame, stop_pattern: str | None, out: str = "terms",
               min_single: int = 3, text_col: str = "text") -> DataFrame:
    """Add ``out``: the post's items with in-post counts, ``array<struct<item, freq>>``.

    Items are every distinct chunk of two or more words, and every word that
    occurs at least ``min_single`` times over all chunks.  The intermediate
    arrays are separate projections, so each is computed once per row and
    the counting lambdas only read finished arrays.
    """
    tmp = [f"__{out}_{k}" for k in ("c", "ps", "ws", "pst", "wst")]
    chunks, p_sorted, w_sorted, p_starts, w_starts = (F.col(c) for c in tmp)
    staged = (df.withColumn(tmp[0], PF.term_chunks(PF.ascii_lower(F.col(text_col)), stop_pattern))
              .withColumn(tmp[1], F.sort_array(F.filter(chunks, lambda c: F.instr(c, " ") > 0)))
              .withColumn(tmp[2], F.sort_array(F.flatten(F.transform(
                  chunks, lambda c: F.split(c, " ")))))
              .withColumn(tmp[3], PF.run_starts(p_sorted))
              .withColumn(tmp[4], PF.run_starts(w_sorted)))
    phrases = PF.run_lengths(p_sorted, p_starts)
    words = F.filter(PF.run_lengths(w_sorted, w_starts), lambda r: r["freq"] >= min_single)
    return staged.withColumn(out, F.concat(phrases, words)).drop(*tmp)


def explode_items(df: DataFrame, column: str, alias: str = "t") -> DataFrame:
    """One row per element of an array column that ``with_terms`` built.

    ``explode_outer`` followed by a NULL filter, because for a plain
    ``explode`` Spark infers a ``size(...) > 0`` filter and pushes it below
    the staged projections, where it would rebuild the whole array chain.
    """
    keep = [c for c in df.columns if c != column]
    return (df.select(*keep, F.explode_outer(column).alias(alias))
            .where(F.col(alias).isNotNull()))


def post_terms(posts: DataFrame, stop_terms: DataFrame | None, min_single: int = 3) -> DataFrame:
    """One row per post row and extracted item, with the item's in-post count."""
    pattern = stop_word_pattern(stop_terms) if stop_terms is not None else None
    items = with_terms(posts.select("id", "place", "text"), pattern, "terms", min_single)
    return (explode_items(items.select("id", "place", "terms"), "terms")
            .select("id", "place", F.col("t.item").alias("item"), F.col("t.freq").alias("freq")))


def remove_stop_terms(freq: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Drop items equal to a normalised stop entry, whole phrases included.

    The stop side is distinct and small, so the planner broadcasts it (AQE
    checks its size at run time and falls back to a shuffle join beyond the
    threshold); the frequency side is never shuffled for this step.
    """
    stops = stop_list(stop_terms).select(F.col("term").alias("item"))
    return freq.join(stops, "item", "left_anti").select(*freq.columns)
