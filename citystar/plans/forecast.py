"""Forecasts of monthly arrivals per port city from the stored arrival history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_history(facts: DataFrame) -> DataFrame:
    """Stored arrivals per port city and arrival month (months with arrivals only)."""
    return (facts.where(F.col("arrival_date").isNotNull())
            .groupBy("port_city_id", F.trunc("arrival_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_arrivals")))


def linear_trend_forecast(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares line through each city's monthly counts, extended ``horizon`` months.

    Months between a city's first and last month without arrivals count as zero. Their zeros add
    nothing to the sums of y and x*y, and the sums of x and x^2 over 0..n-1 have closed forms, so
    the fit is one aggregation over the months that do have arrivals - no calendar is exploded.
    Forecasts below zero are reported as zero.
    """
    first = history.groupBy("port_city_id").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    x = F.months_between(F.col("month"), F.col("_first")).cast("double")
    sums = (history.join(first, "port_city_id")
            .groupBy("port_city_id", "_first", "_last")
            .agg(F.sum("n_arrivals").cast("double").alias("_sy"), F.sum(x * F.col("n_arrivals")).alias("_sxy")))
    n = F.months_between(F.col("_last"), F.col("_first")).cast("double") + F.lit(1.0)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    denominator = n * sxx - sx * sx
    slope = F.when(denominator > 0, (n * F.col("_sxy") - sx * F.col("_sy")) / denominator).otherwise(F.lit(0.0))
    fitted = sums.select("port_city_id", "_last", n.alias("n_months"), slope.alias("slope"),
                         ((F.col("_sy") - slope * sx) / n).alias("intercept"))
    steps = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    at = F.col("n_months") - 1 + F.col("step")
    return steps.select(
        "port_city_id", F.add_months("_last", F.col("step")).alias("month"), F.col("step").alias("months_ahead"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * at).alias("forecast_arrivals"),
        F.col("n_months").cast("bigint").alias("history_months"), "slope")
