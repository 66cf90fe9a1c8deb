"""Phrases that recur across posts, counted a few lengths at a time.

Every word of a post that can begin a phrase is sent once, with the words that
follow it, to where the posts with the same first words are counted.  All
phrases that begin there are counted in that place, so each of them costs no
shuffle of its own.  A longer phrase can only recur if its beginning does, so
the next lengths are counted for the beginnings that recur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.functions.text import CHUNK_MARK
from placelens.operators.text import stop_list, stop_word_pattern
from placelens.session import new_work_dir

_MOST_LENGTHS = 16  #: lengths counted together


def _chunk_lines(posts: DataFrame) -> DataFrame:
    """The chunks of two or more words of every post, each once, in one string."""
    chunks = F.array_distinct(F.filter(PF.term_chunks(PF.ascii_lower(F.col("text")), None), lambda chunk: F.instr(chunk, " ") > 0))
    place = F.when(F.col("place").isNotNull(), F.xxhash64("place"))
    # An outer explode, as Spark would move a filter below it and cut every text twice.
    return (posts.where("id is not null and text is not null")
            .select("id", place.alias("place"), F.explode_outer(F.array(F.array_join(chunks, CHUNK_MARK))).alias("chunks")).where("chunks != ''"))


def _beginnings(lines: DataFrame, least: int, most: int, key_words: int) -> DataFrame:
    """Every run of ``least`` to ``most`` words that a post has from some word on, as long as its chunk allows.

    ``key`` stands for the first ``key_words`` words.  ``seen`` says how many of
    the lengths begin another run of the same post too, which counts for them.
    """
    long_enough = F.col("chunks").rlike(f"(?:[^ |]++ ){{{least - 1}}}")
    chunks = (lines.where(long_enough).repartition("id").select("id", "place", F.explode(F.split("chunks", r"\|")).alias("chunk"))
              .select("id", "place", F.split("chunk", " ").alias("words")).where(F.size("words") >= least))
    runs = (chunks.select("id", "place", "words", F.explode(F.sequence(F.lit(1), F.size("words") - (least - 1))).alias("at"))
            .select("id", "place", F.array_join(F.slice("words", F.col("at"), F.lit(most)), " ").alias("run")))
    # A blank sorts before all letters, so the run before has the most words in common.
    before = F.lag("run").over(Window.partitionBy("id").orderBy("run"))
    same = [(F.substring_index("run", " ", n) == F.substring_index("before", " ", n)).cast("int") for n in range(least, most + 1)]
    return runs.withColumn("before", before).select(
        F.xxhash64(F.substring_index("run", " ", key_words)).alias("key"), "run", "place", F.coalesce(sum(same[1:], same[0]), F.lit(0)).alias("seen"))


def _count_phrases(beginnings: DataFrame, least: int, min_posts: int) -> DataFrame:
    """Posts and places of every phrase that begins a run, if enough posts have it."""
    n_words = F.size(F.split("run", " "))
    phrases = (beginnings.select("key", "run", "place", "seen", F.explode(F.sequence(F.lit(least), n_words)).alias("words"))
               .select("key", "words", F.expr("substring_index(run, ' ', words)").alias("phrase"), "place", (F.col("words") >= F.col("seen") + least).alias("is_new")))
    return (phrases.groupBy("key", "words", "phrase", "place").agg(F.count_if("is_new").alias("posts"))
            .groupBy("key", "words", "phrase").agg(F.sum("posts").alias("posts"), F.count("place").alias("places"))
            .where(F.col("posts") >= min_posts).drop("key"))


def _ends_well(phrase: Column, stop_pattern: str | None) -> Column:
    """Whether neither the first nor the last word is a stop word."""
    if not stop_pattern:
        return F.lit(True)
    return ~phrase.rlike(f"^{stop_pattern} ") & ~phrase.rlike(f" {stop_pattern}$")


def recurring_phrases(posts: DataFrame, stop_terms: DataFrame, min_posts: int = 3) -> DataFrame:
    """Phrases of two or more words that at least ``min_posts`` posts share.

    Returns ``phrase``, its number of ``words``, and the numbers of ``posts``
    and ``places`` that have it.  A phrase lies within a chunk between links and
    punctuation, neither begins nor ends with a stop word, and is no stop
    entry itself.  It is left out if a longer phrase holds it and as many posts
    have that.  Posts without id or text are ignored.
    """
    spark, folder = posts.sparkSession, new_work_dir(posts.sparkSession, "phrases")
    pattern = stop_word_pattern(stop_terms)
    _chunk_lines(posts).write.parquet(f"{folder}/chunks")
    lines = spark.read.parquet(f"{folder}/chunks")
    least, most, longest = 2, 3, 1
    while longest == least - 1:
        beginnings = _beginnings(lines, least, most, max(2, longest))
        if longest > 1:
            recurring = spark.read.parquet(f"{folder}/recurring/words={longest}").select(F.xxhash64("phrase").alias("key")).hint("shuffle_hash")
            beginnings = beginnings.join(recurring, "key", "left_semi")
        else:
            beginnings = beginnings.repartition("key")
        _count_phrases(beginnings, least, min_posts).write.mode("append").partitionBy("words").parquet(f"{folder}/recurring")
        found = spark.read.schema("phrase string, posts long, places long, words int").parquet(f"{folder}/recurring")
        longest = found.agg(F.max("words")).first()[0] or 1
        if longest < most:
            break
        least, most = most + 1, most + min(most + 2, _MOST_LENGTHS)
    if longest == 1:
        return spark.createDataFrame([], "phrase string, words int, posts long, places long")

    # From the longest to the shortest: what lies within a phrase of as many posts.
    stops = stop_list(stop_terms).select(F.col("term").alias("phrase"), F.lit(True).alias("is_stop"))
    within = spark.createDataFrame([], "phrase string, posts long")
    for length in range(longest, 1, -1):
        inner = within.distinct().withColumn("is_within", F.lit(True))
        phrases = spark.read.parquet(f"{folder}/recurring/words={length}")
        (phrases.join(stops, "phrase", "left").join(inner, ["phrase", "posts"], "left")
         .select("phrase", "posts", "places", (F.col("is_stop").isNull() & _ends_well(F.col("phrase"), pattern)).alias("is_phrase"),
                 F.col("is_within").isNotNull().alias("is_within")).write.parquet(f"{folder}/closed/words={length}"))
        first_word = F.length(F.substring_index("phrase", " ", 1))
        within = (spark.read.parquet(f"{folder}/closed/words={length}").where("is_phrase or is_within")
                  .select(F.explode(F.array(F.substring_index("phrase", " ", length - 1), F.substring("phrase", first_word + 2, F.length("phrase")))).alias("phrase"), "posts"))
    closed = spark.read.parquet(f"{folder}/closed").where("is_phrase and not is_within")
    return closed.select("phrase", F.col("words").cast("int").alias("words"), "posts", "places")
