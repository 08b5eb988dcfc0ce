"""Recurring revenue forecasts per business unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.functions.dates import month_number, month_number_of, month_start
from termbook.operators.joins import join_group_summary
from termbook.revenue.trends import revenue_by_month
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source

HORIZON_MONTHS = 12

# Half-life of the exponential decay used to weight past monthly changes.
_HALF_LIFE_MONTHS = 18


def forecast_series(
    series: DataFrame, origins: list[int], known_until: int
) -> DataFrame:
    """Forecast each business unit's ``recurring_usd`` from every origin month by the drift method.

    The drift is the exponentially weighted mean monthly change up to the origin. Missing months
    count as zero. ``origins`` and ``known_until`` are month numbers, and actuals are included
    through ``known_until``.
    """
    decay = 0.5 ** (1 / _HALF_LIFE_MONTHS)
    actuals = series.select(
        "bu_name", month_number("month_start").alias("month"), "recurring_usd"
    )
    history = actuals.selectExpr(
        "*", f"explode(array({', '.join(map(str, origins))})) AS origin"
    ).selectExpr("*", "origin - month AS age", "double(recurring_usd) AS usd")
    # Each value is added in its own month's difference and subtracted in the next month's.
    weight = f"pow({decay}D, age) - IF(age > 0, pow({decay}D, age - 1), 0)"
    total_weight = f"(1 - pow({decay}D, max(age) + 1)) / (1 - {decay}D)"
    trends = history.where("age >= 0").groupBy("origin", "bu_name")
    trends = trends.agg(
        expr("sum(IF(age = 0, usd, 0)) AS level"),
        expr(f"sum(usd * ({weight})) / ({total_weight}) AS drift"),
    )
    forecast_months = trends.selectExpr(
        "*", f"explode(sequence(origin + 1, origin + {HORIZON_MONTHS})) AS month"
    )
    return join_group_summary(forecast_months, actuals, ["bu_name", "month"]).select(
        month_start("origin").alias("origin_month"),
        "bu_name",
        month_start("month").alias("month_start"),
        expr(
            f"IF(month <= {known_until}, coalesce(recurring_usd, 0), NULL) AS actual_usd"
        ),
        expr(
            "round(greatest(level + drift * (month - origin), least(level, 0)), 2) AS forecast_usd"
        ),
    )


def revenue_forecast(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Forecast twelve months from the run month, with a backtest starting one year earlier."""
    run_month = month_number_of(settings.run_date)
    series = revenue_by_month(spark, source, settings)
    return forecast_series(
        series, [run_month - HORIZON_MONTHS, run_month], known_until=run_month
    )
