"""Top-down forecast of new reports per county and month.

A single county's monthly counts are too noisy to estimate seasonality. Trend and seasonality are
therefore fitted on the total across counties, and the forecast is allocated by recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, lit, posexplode

from caserelay.functions.times import month_number
from caserelay.sources.tables import read_tables
from caserelay.storage.scratch import materialize

SHARE_HALF_LIFE_MONTHS = 24


def forecast_totals(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a monthly series using a linear trend with multiplicative seasonality."""
    months = np.arange(len(totals) + horizon)
    past_months = months[: len(totals)]
    seasonality = np.ones(12)
    for _ in range(3):
        coefficients = np.polyfit(
            past_months, totals / seasonality[past_months % 12], min(1, len(totals) - 1)
        )
        trend = np.polyval(coefficients, months).clip(min=0)
        # Add a pseudocount of 10 to both sums to shrink the factors of sparse months towards 1.
        observed, expected = (
            np.bincount(past_months % 12, x, 12) + 10
            for x in (totals, trend[past_months])
        )
        seasonality = observed / expected
    return (trend * seasonality[months % 12])[len(totals) :]


def forecast_by_county(
    reports: DataFrame,
    details: DataFrame,
    counties: DataFrame,
    first_month: date,
    training_months: int,
    horizon: int,
) -> DataFrame:
    """Return each county's ``forecast`` and ``actual`` count to date for the months after training."""
    counties = counties.select(col("id").alias("county_id"))
    month_index = (month_number("created_at") - month_number(lit(first_month))).alias(
        "month"
    )
    report_months = reports.select(col("id").alias("case_id"), month_index)
    counts = (
        details.select("case_id", "county_id")
        .distinct()
        .join(
            report_months.filter(
                report_months.month.between(0, training_months + horizon - 1)
            ),
            "case_id",
        )
        .groupBy("county_id", "month")
        .agg(count("*").alias("actual"))
        .join(counties, "county_id", "left_semi")
    )
    counts = materialize(counts, "county-months")
    training_data = counts.filter(counts.month < training_months)

    totals_by_month = dict(training_data.groupBy("month").sum("actual").collect())
    totals = np.array(
        [totals_by_month.get(month, 0) for month in range(training_months)], dtype=float
    )
    decay = 0.5 ** (1 / SHARE_HALF_LIFE_MONTHS)
    weighted_total = totals @ decay ** np.arange(training_months, 0, -1)
    scale_factors = forecast_totals(totals, horizon) / (weighted_total or 1.0)

    weighted_count = F.sum(
        training_data.actual * F.pow(decay, training_months - training_data.month)
    )
    county_weights = training_data.groupBy("county_id").agg(
        weighted_count.alias("recent")
    )
    forecast_grid = counties.join(county_weights, "county_id", "left").select(
        "*", posexplode(lit(scale_factors.tolist())).alias("step", "factor")
    )
    forecast_grid = forecast_grid.withColumn(
        "month", forecast_grid.step + training_months
    )
    return forecast_grid.join(counts, ["county_id", "month"], "left").select(
        "county_id",
        add_months(lit(first_month), "month").alias("forecast_month"),
        coalesce("actual", lit(0)).alias("actual"),
        (coalesce("recent", lit(0.0)) * col("factor")).alias("forecast"),
    )


def forecast_county_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January 2019 through June 2024 and forecast the next six months."""
    tables = read_tables(
        spark, data_dir, "incident_reports", "survivor_details", "counties"
    )
    return forecast_by_county(*tables, date(2019, 1, 1), training_months=66, horizon=6)
