"""Quality rules whose cutoffs are chosen under a guaranteed false-rejection rate.

Each rule rejects documents in which one signal, such as the share of repeated
words, exceeds a cutoff.  For every stratum the cutoffs are tested on labelled
documents from the loosest to the strictest.  A cutoff passes if an exact
binomial test shows that it rejects at most the allowed share of good
documents.  Testing in that fixed order needs no correction within one rule;
across rules and strata the error level is split evenly (Bonferroni).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.llm.expressions import let
from placelens.session import new_work_dir

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WINDOW_WORDS = 8
#: Cutoffs of more strata than these are joined by a shuffle.
BROADCAST_STRATA = 50_000
#: Signals and the cutoffs tested for each, from the loosest to the strictest.
CUTOFFS = {
    "symbol_share": (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05),
    "repeat_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2),
    "bang_share": (2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "dup_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
}


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur at least twice in the text, from the windows' hashes."""
    # Equal windows become neighbours; element numbers start at 1.
    sorted_windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda windows, a, k: F.coalesce(F.get(windows, k)["h"] == a["h"], F.lit(False))
    starts = let(sorted_windows, lambda windows: F.sort_array(F.transform(
        F.filter(windows, lambda a, k: same(windows, a, k - 1) | same(windows, a, k + 1)), lambda a: a["i"])))
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def text_signals(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of the whole ``text`` and the shares that the rules test.

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty.  All counts of an empty text are 0.  The counts replace
    columns of the same names.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    # Windows refer to the word hashes many times; a plain column might be inlined there and computed each time.
    windows = let(F.transform("_words", lambda w: F.xxhash64(w)), lambda words: F.when(
        F.size(words) >= WINDOW_WORDS, F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1),
                                                   lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW_WORDS))))))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    share = lambda n, of: F.coalesce(F.try_divide(F.col(n).cast("double"), F.col(of)), F.lit(0.0))
    return (docs
            .withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
            .withColumn("_windows", windows)
            .withColumn("_lines", lines)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.when(F.col("_windows").isNull(), 0).otherwise(
                    _repeated_words(F.col("_windows"))).cast("long"),
                "n_bangs": (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long"),
            })
            .drop("_words", "_windows", "_lines")
            .withColumns({
                "symbol_share": share("n_symbols", "word_chars"),
                "repeat_share": share("n_repeat_words", "n_words"),
                "bang_share": share("n_bangs", "n_words"),
                "dup_line_share": share("n_dup_lines", "n_lines"),
            }))


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series at x + 7."""
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - sum((F.log(x + i) for i in range(1, 7)), F.log(x))


def binomial_tail(k: Column, n: Column, p: float, terms: int = 2000) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), or 1 where k is not below the mean.

    Terms are summed downwards from k, where they are largest.  What lies
    beyond ``terms`` of them is bounded by a geometric series, so the result is
    never too small.
    """
    k, n = k.cast("double"), n.cast("double")
    at_k = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
                 + k * math.log(p) + (n - k) * math.log1p(-p))
    odds = (1 - p) / p
    ratio = lambda i: (k - i) * odds / (n - k + i + 1)
    summed = F.aggregate(
        F.sequence(F.lit(0), F.lit(terms - 1)), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: F.struct((a["term"] * F.greatest(ratio(i), F.lit(0.0))).alias("term"),
                              (a["sum"] + a["term"] * F.greatest(ratio(i), F.lit(0.0))).alias("sum")),
        lambda a: a["sum"] + a["term"] / (1 - F.greatest(ratio(F.lit(terms)), F.lit(0.0))))
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.lit(1.0), at_k * summed))


def choose_cutoffs(signals: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per stratum with the cutoff of each signal, null where none passes.

    With probability 1 - ``error`` over the labelled documents, the rules
    together reject at most ``max_false_rejection`` of the good documents of
    every stratum.  Of the cutoffs that pass, the one that best separates the
    labels is taken, and of equals the loosest.  Labels with a null id or
    quality don't count; an id that is labelled both ways counts as good.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = signals.select("doc_id", "stratum", *CUTOFFS).join(known, "doc_id")
    tests = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.lit(i).alias("step"), F.lit(c).alias("cutoff"),
                                         (F.col(s) > c).cast("int").alias("rejected"))
                                for s, cutoffs in CUTOFFS.items() for i, c in enumerate(cutoffs)]))
    # Counts per stratum and number of passed cutoffs are summed before rows meet.
    counts = (labelled.select("stratum", "quality", tests.alias("t")).groupBy("stratum", "t.signal", "t.step", "t.cutoff")
              .agg(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                   F.sum(F.when(F.col("quality") == 1, F.col("t.rejected")).otherwise(0)).alias("good_rejected"),
                   F.sum(F.when(F.col("quality") != 1, F.col("t.rejected")).otherwise(0)).alias("bad_rejected")))
    strata = counts.agg(F.count_distinct("stratum").alias("strata"))
    allowed = max_false_rejection / len(CUTOFFS)
    passed = (counts.join(F.broadcast(strata))  # one row
              .where(binomial_tail(F.col("good_rejected"), F.col("good"), allowed) <= error / (len(CUTOFFS) * F.col("strata"))))
    best = F.max_by("cutoff", F.struct(F.col("bad_rejected") - F.col("good_rejected"), -F.col("step")))
    return passed.groupBy("stratum").pivot("signal", list(CUTOFFS)).agg(best).toDF("stratum", *[f"max_{s}" for s in CUTOFFS])


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk: float) -> DataFrame:
    """Judge every document: ``doc_id``, the signals, ``base_failed`` and ``kept``.

    Documents of under 20 words, or of which over 30 % of the words repeat in
    windows of eight, fail in any case.  The others are kept unless a signal
    exceeds its stratum's cutoff.  A stratum with too few labels for any
    guarantee has no cutoffs.  Null strata form one of their own.
    Further columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "quality")
    text_signals(docs.select("doc_id", "text", F.coalesce(stratum, F.lit("")).alias("stratum"))).drop("text").write.parquet(folder)
    signals = spark.read.parquet(folder)
    choose_cutoffs(signals, labels, **risk).write.parquet(f"{folder}-cutoffs")
    cutoffs = spark.read.parquet(f"{folder}-cutoffs")
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    exceeded = F.lit(False)
    for s in CUTOFFS:
        exceeded |= F.coalesce(F.col(s) > F.col(f"max_{s}"), F.lit(False))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (signals.join(cutoffs, "stratum", "left")
            .select(*signals.columns, base_failed.alias("base_failed"), (~base_failed & ~exceeded).alias("kept")))
