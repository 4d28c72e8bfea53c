"""Models that predict a user's rating of a place and their spend per visit.

Both models are additive: a segment baseline plus a user offset and a place offset. Unseen (cold-start)
users and places have a zero offset and fall back to the baseline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    HIGHEST_RATING,
    LOWEST_RATING,
    valid_sales_amount,
    coalesce_zero,
    valid_rating,
)
from dinemart.operators.joins import join_lookup
from dinemart.operators.offsets import fit_offsets
from dinemart.plans.models.splits import CUT_OFF, is_before
from dinemart.plans.tastes.cuisines import with_taste_match
from dinemart.plans.views import read_user_budgets, read_visits_with_non_null
from dinemart.session import materialise

_USER_PLACE_KEY = ("user_id", "place_id")

# Regularisation: each offset is shrunk as if it had this many extra visits with a zero residual.
_REG_PARAM = 3
_TOLERANCE = 0.02


def rating_prediction(
    spark: SparkSession, location: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict ratings for user-place pairs rated on or after ``cut_off``, training on earlier ratings."""
    rated_visits = read_visits_with_non_null(
        spark, location, *_USER_PLACE_KEY, "visit_date"
    ).filter(valid_rating("rest_rating").isNotNull())

    def with_segment(pairs: DataFrame) -> DataFrame:
        return with_taste_match(pairs, location).withColumnRenamed("is_match", "kind")

    train_df = with_segment(
        _aggregate_by_user_place(
            rated_visits.filter(is_before(cut_off)), F.col("rest_rating")
        )
    )
    test_df = (
        rated_visits.filter(~is_before(cut_off))
        .groupBy(*_USER_PLACE_KEY)
        .agg(F.avg("rest_rating").alias("actual_rating"))
    )
    predictions = _predict(
        train_df, with_segment(test_df), default=(LOWEST_RATING + HIGHEST_RATING) / 2
    )
    clipped_rating = F.least(
        F.greatest("prediction", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return predictions.select(
        *test_df.columns, clipped_rating.alias("predicted_rating")
    )


def visit_spend_prediction(
    spark: SparkSession, location: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the sales amount of each visit on or after ``cut_off``, training on earlier amounts.

    Visits with no amount are also scored. Amounts are log-transformed, so the offsets are multiplicative.
    """
    visits = read_visits_with_non_null(
        spark, location, *_USER_PLACE_KEY, "visit_date"
    ).withColumn("amount", F.when(valid_sales_amount() > 0, valid_sales_amount()))

    def with_segment(pairs: DataFrame) -> DataFrame:
        return join_lookup(
            pairs, read_user_budgets(spark, location), "user_id", "left"
        ).withColumnRenamed("budget", "kind")

    train_df = with_segment(
        _aggregate_by_user_place(
            visits.filter(is_before(cut_off)).dropna(subset="amount"), F.log("amount")
        )
    )
    test_df = (
        visits.filter(~is_before(cut_off))
        .groupBy(*_USER_PLACE_KEY, "visit_date")
        .agg(F.avg("amount").alias("actual_amount"))
    )
    clipped_log_amount = F.least(F.greatest("prediction", F.lit(-700.0)), F.lit(700.0))
    predictions = _predict(train_df, with_segment(test_df), default=0.0)
    return predictions.select(
        *test_df.columns, F.exp(clipped_log_amount).alias("predicted_amount")
    )


def _aggregate_by_user_place(visits: DataFrame, measure: Column) -> DataFrame:
    return visits.groupBy(*_USER_PLACE_KEY).agg(
        F.count("*").alias("observations"), F.sum(measure).alias("total")
    )


def _predict(train_df: DataFrame, test_df: DataFrame, default: float) -> DataFrame:
    """Fit on ``train_df`` and add ``prediction`` to ``test_df``. Both need a low-cardinality segment column, ``kind``."""
    train_df = materialise(train_df)
    segment_stats = (
        train_df.groupBy("kind")
        .agg(F.sum("total").alias("total"), F.sum("observations").alias("n"))
        .collect()
    )
    global_mean = (
        sum(row.total for row in segment_stats) / sum(row.n for row in segment_stats)
        if segment_stats
        else default
    )
    baseline = F.coalesce(
        *(
            F.when(F.col("kind").eqNullSafe(F.lit(row.kind)), row.total / row.n)
            for row in segment_stats
        ),
        F.lit(global_mean),
    )
    offsets = fit_offsets(
        train_df.withColumn("total", F.col("total") - baseline * F.col("observations")),
        _REG_PARAM,
        _TOLERANCE,
    )
    test_with_offsets = join_lookup(
        join_lookup(test_df, offsets.users, "user_id", "left"),
        offsets.places,
        "place_id",
        "left",
    )
    return test_with_offsets.withColumn(
        "prediction",
        baseline + coalesce_zero("user_offset") + coalesce_zero("place_offset"),
    )
