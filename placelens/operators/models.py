"""Relating post metrics to census income: correlation and a linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens import functions as PF

MODEL_FEATURES = ["avg_grade", "avg_tweet_length", "avg_followers", "avg_statuses"]
MIN_MODEL_ROWS = 6


def grade_income_correlation_by_state(compared: DataFrame) -> DataFrame:
    """Pearson correlation of city grade and income per state, cities weighted equally.

    NULL when a state has fewer than 3 kept cities or either variance is 0.
    """
    kept = (compared.where(PF.is_city(F.col("place")) & F.col("avg_grade").isNotNull()
                           & F.col("income").isNotNull())
            .withColumn("state", F.substring("place", -2, 2)))
    agg = kept.groupBy("state").agg(
        F.count(F.lit(1)).alias("cities"),
        F.corr("avg_grade", "income").alias("_r"),
        F.var_pop("avg_grade").alias("_vx"),
        F.var_pop("income").alias("_vy"))
    ok = (F.col("cities") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("state", "cities", F.when(ok, F.col("_r")).alias("correlation"))


def income_from_post_metrics(compared: DataFrame) -> DataFrame:
    """Ordinary least squares of city income on the four post metrics.

    The fit is Spark ML's normal-equation solver: one distributed pass
    accumulates the 5 x 5 Gram matrix, and only that matrix is solved on the
    driver.  Rows: one coefficient per term plus 'r2'; no rows with fewer than
    six usable cities.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    usable = compared.where(F.col("income").isNotNull())
    for c in MODEL_FEATURES:
        usable = usable.where(F.col(c).isNotNull())
    spark = compared.sparkSession
    schema = "term string, value double"
    # One row per city: small, and read by the count, the fit and the summary.
    usable = usable.select(*MODEL_FEATURES, F.col("income").cast("double").alias("income")).persist()
    try:
        if usable.count() < MIN_MODEL_ROWS:
            return spark.createDataFrame([], schema)
        data = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(usable)
        model = LinearRegression(featuresCol="features", labelCol="income", solver="normal",
                                 regParam=0.0, elasticNetParam=0.0, standardization=False,
                                 fitIntercept=True).fit(data)
        rows = [("intercept", float(model.intercept))]
        rows += [(name, float(v)) for name, v in zip(MODEL_FEATURES, model.coefficients.toArray())]
        rows.append(("r2", float(model.summary.r2)))
    finally:
        usable.unpersist()
    return spark.createDataFrame(rows, schema)
