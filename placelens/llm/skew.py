"""Look-ups that stay even when one key holds much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def look_up(rows: DataFrame, table: DataFrame, key: str, salts: int = SALTS) -> DataFrame:
    """Left-join ``rows`` to ``table`` on ``key``, spreading every key over ``salts`` tasks.

    ``table`` has one row per key.  Its rows are repeated once per salt, so a
    key with a third of all rows is still shared out.  Rows whose key is null
    or missing keep nulls.  ``rows`` needs no column named ``_salt``.

    A row's salt depends on nothing but its columns, so a task that runs again,
    perhaps with its rows in another order, sends each to the same place.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [key, "_salt"], "left").drop("_salt")
