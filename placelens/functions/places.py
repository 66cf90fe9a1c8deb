"""Column expressions over place keys such as 'Fenburg, MA'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_city(place: Column) -> Column:
    """True when the raw name looks like 'City, ST'.

    The name is longer than 4 characters and its fourth character from the
    end is a comma, so 'Austin, TX' passes and 'Texas, USA' fails.  NULL gives
    false.
    """
    return F.coalesce((F.length(place) > 4) & (F.substring(place, -4, 1) == ","),
                      F.lit(False))


def state_code(place: Column) -> Column:
    """The last two characters of a city-shaped name, else NULL."""
    return F.when(is_city(place), F.substring(place, -2, 2))


def place_key(city: Column, state: Column) -> Column:
    """'City, ST' exactly as typed; NULL when either part is NULL."""
    return F.concat(city, F.lit(", "), state)


def region_code(region: Column) -> Column:
    """The state code a map region asks for, or NULL when it is not a US region.

    A region must start with 'US-' (case-sensitive); the code is the next three
    characters or fewer, possibly empty.
    """
    return F.when(region.startswith("US-"), F.substring(region, 4, 3))
