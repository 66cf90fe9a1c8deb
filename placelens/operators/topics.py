"""What sets places apart: distinctive keywords, incomes by topic, residents and a map of located posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators.posts import split_by_geo, us_posts
from placelens.operators.text import with_grade

#: Edge of a map cell in degrees, by zoom level.
CELL_DEGREES = [4.0, 1.0, 0.25]


def distinctive_keywords(freq: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items of each place that it uses most above the average, by log-likelihood ratio.

    ``freq`` is read several times; store it first if it is costly.  Only the
    total count reaches the driver.
    """
    total = freq.agg(F.sum("freq")).first()[0] or 0
    rows = (freq.join(freq.groupBy("place").agg(F.sum("freq").alias("of_place")), "place")
            .join(freq.groupBy("item").agg(F.sum("freq").alias("of_item")), "item"))
    whole = lambda c: c.cast("decimal(19,0)")
    above = whole(F.col("freq")) * whole(F.lit(total)) > whole(F.col("of_place")) * whole(F.col("of_item"))
    f, n, item, everything = (c.cast("double") for c in (F.col("freq"), F.col("of_place"), F.col("of_item"), F.lit(total)))
    elsewhere = F.when(item > f, (item - f) * F.ln((item - f) * everything / ((everything - n) * item))).otherwise(0.0)
    score = F.round(2 * (f * F.ln(f * everything / (n * item)) + elsewhere), 6)
    order = Window.partitionBy("place").orderBy(F.desc("score"), "item")
    return (rows.where(above).select("place", "item", "freq", score.alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("place", "rank", "item", "freq", "score"))


def topic_incomes(topics: dict[str, DataFrame], census_city: DataFrame) -> DataFrame:
    """Mean income of the places where each item is used, weighted by use; ``topics`` maps a kind to its counts."""
    incomes = census_city.where("income is not null").select("place", "income")
    kinds = [freq.select(F.lit(kind).alias("kind"), "place", "item", "freq") for kind, freq in topics.items()]
    rows = kinds[0]
    for more in kinds[1:]:
        rows = rows.unionByName(more)
    return (rows.join(incomes, "place").groupBy("kind", "item")
            .agg(F.count("*").alias("places"), F.sum("freq").alias("uses"),
                 (F.sum(F.col("freq") * F.col("income")) / F.sum("freq")).alias("avg_income")))


def _posts_per_city(posts: DataFrame) -> DataFrame:
    used = posts.where(F.col("id").isNotNull() & F.col("user_id").isNotNull() & PF.is_city(F.col("place")))
    return used.select("user_id", "place", "id").distinct().groupBy("user_id", "place").agg(F.count("*").alias("n"))


def _homes(per_place: DataFrame) -> DataFrame:
    """Each author's city with most posts, the first by name of several, and their number ``n``."""
    home = F.min(F.struct((-F.col("n")).alias("n"), "place")).alias("home")
    return per_place.groupBy("user_id").agg(home).select("user_id", "home.place", (-F.col("home.n")).alias("n"))


def posts_placed_by_author(raw: DataFrame) -> DataFrame:
    """The home city of the author for every post without place and coordinates.

    ``share`` tells how much of what the author posted with a place is from
    there.  Each post counts once, as it was first collected.  ``city`` and
    ``share`` are NULL for authors without a home city.
    """
    placed = raw.where("place.full_name is not null and id is not null and user.id is not null").select(F.col("user.id").alias("user_id"), "id")
    totals = placed.distinct().groupBy("user_id").agg(F.count("*").alias("total"))
    homes = _homes(_posts_per_city(us_posts(raw, ["user.id AS user_id"]))).join(totals, "user_id")
    post = F.struct(F.col("user.id").alias("user_id"), (F.col("geo").isNull() & F.col("place.full_name").isNull()).alias("unplaced"))
    first = raw.where("id is not null").groupBy("id").agg(F.min_by(post, "collected_at").alias("post")).select("id", "post.*")
    return (first.where("unplaced and user_id is not null").join(homes, "user_id", "left")
            .select("id", "user_id", F.col("place").alias("city"), (F.col("n") / F.col("total")).alias("share")))


def residents_by_place(posts: DataFrame, census_city: DataFrame) -> DataFrame:
    """Authors by home city, the city of most of their posts, beside its population.

    ``posts`` has ``id``, ``user_id`` and ``place``.  Copies of a post count once.
    """
    per_place = _posts_per_city(posts)
    homes = _homes(per_place).groupBy("place").agg(F.count("*").alias("authors"))
    authors = F.coalesce("authors", F.lit(0))
    return (per_place.select("place").distinct().join(homes, "place", "left")
            .join(census_city.select("place", "pop"), "place", "left")
            .select("place", authors.alias("authors"), "pop",
                    F.try_divide(1000.0 * authors, F.col("pop").cast("double")).alias("authors_per_1000")))


def located_post_map(raw: DataFrame) -> DataFrame:
    """Posts with exact coordinates per grid cell at each zoom level, with their mean grade."""
    coordinates = F.col("geo.coordinates")
    located = split_by_geo(raw)[0].select(F.get(coordinates, 0).alias("lat"), F.get(coordinates, 1).alias("lon"), "text")
    valid = located.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.lit(size).alias("size")) for k, size in enumerate(CELL_DEGREES)]))
    cell = lambda c: F.floor(F.col(c) / F.col("z.size"))
    return (with_grade(valid).select("lat", "lon", "grade_tenths", levels.alias("z"))
            .groupBy(F.col("z.level").alias("level"), cell("lat").alias("lat_cell"), cell("lon").alias("lon_cell"))
            .agg(F.count("*").alias("posts"),
                 F.try_divide(F.sum("grade_tenths").cast("double"), F.count("grade_tenths") * 10.0).alias("avg_grade")))
