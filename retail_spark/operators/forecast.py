"""Daily sales forecasts per channel, with a test on the last known weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
# A forecast looks at the same weekday in this many weeks.
WEEKS = 8


def sales_forecast(daily: DataFrame, last_day: str) -> DataFrame:
    """Net sales per channel and currency for four weeks up to ``last_day`` and four weeks after it.

    Each day's forecast is the median of the same weekday in the eight weeks
    before its four weeks begin; days without sales count as 0.  The median has the least absolute
    error, and one busy day does not move it.  ``actual_amount`` is NULL after ``last_day``.
    """
    end = dt.date.fromisoformat(last_day)
    start = end - dt.timedelta(days=HORIZON)
    known = daily.where(
        F.col("order_date").isNotNull() & F.col("sales_channel").isNotNull() & F.col("currency").isNotNull()
        & (F.col("order_date") <= F.lit(end))
    ).select("sales_channel", "currency", "order_date", F.coalesce("net_sales_amount", F.lit(0)).alias("amount"))
    series = known.where(F.col("order_date") <= F.lit(start)).select("sales_channel", "currency").distinct()

    days = F.sequence(F.lit(start + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=HORIZON)))
    ahead = F.datediff("forecast_date", F.when(F.col("forecast_date") <= F.lit(end), F.lit(start)).otherwise(F.lit(end)))
    # Whole weeks back to the last same weekday at or before the forecast's start.
    back = F.ceil(ahead / 7).cast("int")
    grid = series.withColumn("forecast_date", F.explode(days)).withColumn(
        "week", F.explode(F.concat(F.array(F.lit(0)), F.sequence(back, back + WEEKS - 1)))
    )
    past = grid.withColumn("order_date", F.date_sub("forecast_date", F.col("week") * 7))
    amount = F.coalesce("amount", F.lit(0).cast("decimal(28,2)"))
    return (
        past.join(known, ["sales_channel", "currency", "order_date"], "left")
        .groupBy("sales_channel", "currency", "forecast_date")
        .agg(
            F.max(F.when((F.col("week") == 0) & (F.col("forecast_date") <= F.lit(end)), amount))
            .cast("decimal(28,2)").alias("actual_amount"),
            F.median(F.when(F.col("week") > 0, amount)).cast("double").alias("forecast_amount"),
        )
    )
