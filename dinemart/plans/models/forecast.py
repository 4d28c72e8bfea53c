"""Forecast daily visits per cuisine."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import mean, median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import coalesce_zero
from dinemart.plans.models.splits import is_before
from dinemart.plans.views import join_place_cuisines, read_visits_with_non_null
from dinemart.session import checkpoint

FORECAST_FROM = date(2020, 5, 18)
HORIZON_DAYS = 14

_LEVEL_WEEKS = 4
_SEASONALITY_WEEKS = 12


def cuisine_visits_forecast(
    spark: SparkSession, location: str, cut_off: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual visits for the two weeks from ``cut_off``, for every cuisine visited before it.

    The forecast is the cuisine's share of visits in the last four weeks times the expected total across
    all cuisines for that weekday. Low-volume cuisines therefore use the pooled weekly seasonality.
    """
    place_counts = (
        read_visits_with_non_null(spark, location, "place_id", "visit_date")
        .groupBy("place_id", "visit_date")
        .count()
    )
    daily_visits = checkpoint(
        join_place_cuisines(place_counts, location)
        .groupBy("cuisine", "visit_date")
        .agg(F.sum("count").alias("visits"))
    )
    history = daily_visits.filter(is_before(cut_off))

    history_dates = [
        cut_off - timedelta(days_ago)
        for days_ago in range(7 * _SEASONALITY_WEEKS, 0, -1)
    ]
    totals = dict(
        history.filter(~is_before(history_dates[0]))
        .groupBy("visit_date")
        .agg(F.sum("visits"))
        .collect()
    )
    daily_counts = [totals.get(day, 0) for day in history_dates]
    recent_total = sum(daily_counts[-7 * _LEVEL_WEEKS :])
    week_forecast = _forecast_next_week(daily_counts)

    is_recent = ~is_before(history_dates[-7 * _LEVEL_WEEKS])
    shares = history.groupBy("cuisine").agg(
        (
            coalesce_zero(F.sum(F.when(is_recent, F.col("visits"))))
            / max(recent_total, 1)
        ).alias("share")
    )
    forecast_totals = [week_forecast[day % 7] for day in range(HORIZON_DAYS)]
    forecasts = shares.select(
        "*", F.posexplode(F.lit(forecast_totals)).alias("day", "expected")
    ).select(
        "cuisine",
        F.date_add(F.lit(cut_off), F.col("day")).alias("visit_date"),
        (F.col("share") * F.col("expected")).alias("forecast_visits"),
    )
    return forecasts.join(daily_visits, ["cuisine", "visit_date"], "left").select(
        "cuisine",
        F.col("visit_date").alias("forecast_date"),
        coalesce_zero("visits").alias("actual_visits"),
        "forecast_visits",
    )


def _forecast_next_week(daily_counts: list[int]) -> list[float]:
    """Forecast the next seven days from full weeks of daily counts. Medians limit the effect of holiday outliers."""
    weeks = [
        week
        for start in range(0, len(daily_counts), 7)
        if any(week := daily_counts[start : start + 7])
    ]
    if not weeks:
        return [0.0] * 7
    seasonality = [median(week[day] / mean(week) for week in weeks) for day in range(7)]
    recent_counts = daily_counts[-7 * _LEVEL_WEEKS :]
    levels = [
        count / seasonality[day % 7]
        for day, count in enumerate(recent_counts)
        if seasonality[day % 7]
    ]
    return [float(median(levels or [0]) * factor) for factor in seasonality]
