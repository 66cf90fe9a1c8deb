"""Finding a place by a name that is spelled differently.

Two names match when at most a quarter of the longer one's characters must be
changed.  Such names share many of their pairs of neighbouring characters, so
they also share one of the rarer pairs of each; only names with one of these in
common are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators.reports import lookup_place, unmatched_places

#: Postal codes of the states and the District of Columbia.
STATES = {
    "ALABAMA": "AL", "ALASKA": "AK", "ARIZONA": "AZ", "ARKANSAS": "AR", "CALIFORNIA": "CA", "COLORADO": "CO", "CONNECTICUT": "CT",
    "DELAWARE": "DE", "DISTRICT OF COLUMBIA": "DC", "FLORIDA": "FL", "GEORGIA": "GA", "HAWAII": "HI", "IDAHO": "ID", "ILLINOIS": "IL",
    "INDIANA": "IN", "IOWA": "IA", "KANSAS": "KS", "KENTUCKY": "KY", "LOUISIANA": "LA", "MAINE": "ME", "MARYLAND": "MD",
    "MASSACHUSETTS": "MA", "MICHIGAN": "MI", "MINNESOTA": "MN", "MISSISSIPPI": "MS", "MISSOURI": "MO", "MONTANA": "MT", "NEBRASKA": "NE",
    "NEVADA": "NV", "NEW HAMPSHIRE": "NH", "NEW JERSEY": "NJ", "NEW MEXICO": "NM", "NEW YORK": "NY", "NORTH CAROLINA": "NC",
    "NORTH DAKOTA": "ND", "OHIO": "OH", "OKLAHOMA": "OK", "OREGON": "OR", "PENNSYLVANIA": "PA", "RHODE ISLAND": "RI",
    "SOUTH CAROLINA": "SC", "SOUTH DAKOTA": "SD", "TENNESSEE": "TN", "TEXAS": "TX", "UTAH": "UT", "VERMONT": "VT", "VIRGINIA": "VA",
    "WASHINGTON": "WA", "WEST VIRGINIA": "WV", "WISCONSIN": "WI", "WYOMING": "WY",
}


def plain_name(name: Column) -> Column:
    """ASCII characters of a name in lower case, with single spaces."""
    return F.btrim(F.regexp_replace(F.lower(PF.ascii_only(name)), r"\s+", " "))


def _city_names(places: DataFrame) -> DataFrame:
    """``place``, its ``state`` and plain ``name``, for all city-shaped places that have one."""
    place = F.col("place")
    name = plain_name(F.substring(place, F.lit(1), F.length(place) - 4))
    return places.where(PF.is_city(place)).withColumns({"state": PF.state_code(place), "name": name}).where("name <> ''")


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a ``left_name`` and a ``right_name`` of the same ``state`` with a ``score`` of 0.75 or more.

    Both tables have ``state`` and ``name``.  The score is 1 less the share of
    characters of the longer name that differ.
    """
    names = (left.select("state", "name", F.lit(True).alias("is_left")).distinct()
             .union(right.select("state", "name", F.lit(False).alias("is_left")).distinct()).where("state is not null and name <> ''"))
    pairs = names.select("*", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.substring(F.concat(F.lit("^"), "name", F.lit("$")), i, F.lit(2)))).alias("at", "pair"))
    # A repeated pair of characters counts as another one each time.
    nth = F.row_number().over(Window.partitionBy("state", "name", "is_left", "pair").orderBy("at"))
    pairs = pairs.select("state", "name", "is_left", F.concat("pair", nth.cast("string")).alias("pair"))
    common = pairs.groupBy("pair").agg(F.count("*").alias("n"))
    # Of the n + 1 pairs of a name of n characters, more than n / 2 stay in any match.
    rarity = F.row_number().over(Window.partitionBy("state", "name", "is_left").orderBy("n", "pair"))
    rare = pairs.join(common, "pair").withColumn("rarity", rarity).where(F.col("rarity") <= F.floor(F.length("name") / 2) + 1)
    side = lambda is_left, name: rare.where(F.col("is_left") == is_left).select("state", "pair", F.col("name").alias(name))
    distance, longer = F.levenshtein("left_name", "right_name"), F.greatest(F.length("left_name"), F.length("right_name"))
    return (side(True, "left_name").join(side(False, "right_name"), ["state", "pair"]).select("state", "left_name", "right_name").distinct()
            .withColumn("distance", distance).where(4 * F.col("distance") <= longer)
            .select("state", "left_name", "right_name", (1 - F.col("distance") / longer).alias("score")))


def census_partners(posts: DataFrame, census_city: DataFrame) -> DataFrame:
    """Census places that a city with posts but without census rows may be, ranked by how alike the names are."""
    cities = _city_names(unmatched_places(posts, census_city).where("side = 'posts_only'").select("place"))
    census = _city_names(census_city.select("place").distinct())
    pairs = (similar_names(cities, census)
             .join(cities.withColumnRenamed("name", "left_name"), ["state", "left_name"])
             .join(census.select("state", F.col("name").alias("right_name"), F.col("place").alias("partner")), ["state", "right_name"]))
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "partner"))
    return pairs.select("place", "partner", rank.cast("int").alias("rank"), "score")


def suggested_lookups(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """For every look-up that finds nothing, the city with posts whose name is most like the typed one.

    The state may be typed in full.  Of equally similar cities, the one with
    more posts counts.  Both columns are NULL when no city is similar enough.
    """
    state = F.upper(F.regexp_replace("state", r"^\s+|\s+$", ""))
    codes = F.create_map(*[F.lit(text) for item in STATES.items() for text in item])
    missing = lookup_place(requests, posts).where("not found").select("request_id")
    typed = (requests.join(missing, "request_id", "left_semi")
             .select("request_id", F.coalesce(F.try_element_at(codes, state), state).alias("state"), plain_name(F.col("city")).alias("name")))
    cities = _city_names(posts.groupBy("place").agg(F.count("*").alias("posts")))
    found = (similar_names(typed, cities).join(cities.withColumnRenamed("name", "right_name"), ["state", "right_name"])
             .groupBy("state", F.col("left_name").alias("name"))
             .agg(F.min(F.struct((-F.col("score")).alias("score"), (-F.col("posts")).alias("posts"), "place")).alias("best")))
    return (typed.join(found, ["state", "name"], "left")
            .select("request_id", F.col("best.place").alias("suggestion"), (-F.col("best.score")).alias("score")))
