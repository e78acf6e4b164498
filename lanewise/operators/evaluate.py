"""Forecast evaluation helpers: aligning stored forecasts to test weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def align_forecast(test: DataFrame, stored: DataFrame, keys=(), date: str = "date",
                   value: str = "forecast") -> DataFrame:
    """Attach a stored forecast to the test weeks: by date, or by position when no date matches.

    ``test`` has (keys..., week_end, y); ``stored`` has (keys..., date, forecast). Per series, if
    any stored date equals a test week the date match is used (unmatched weeks stay null);
    otherwise the i-th stored value (by date) goes to the i-th test week.
    Returns (keys..., week_end, actual, forecast, aligned_by).
    """
    keys = list(keys)
    t = test.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy("week_end")))
    s = stored.select(*keys, F.to_date(F.col(date)).alias("_d"), F.col(value).cast("double").alias("_v"))
    s = s.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy("_d")))
    by_date = s.select(*keys, F.col("_d").alias("week_end"), F.col("_v").alias("_fd"))
    by_pos = s.select(*keys, "_pos", F.col("_v").alias("_fp"))
    x = t.join(by_date, [*keys, "week_end"], "left").join(by_pos, [*keys, "_pos"], "left")
    any_date = F.max(F.col("_fd").isNotNull().cast("int")).over(Window.partitionBy(*keys)) == 1
    x = x.withColumn("_by_date", any_date)
    return x.select(*keys, "week_end", F.col("y").alias("actual"),
                    F.when(F.col("_by_date"), F.col("_fd")).otherwise(F.col("_fp")).alias("forecast"),
                    F.when(F.col("_by_date"), "date").otherwise("position").alias("aligned_by"))
