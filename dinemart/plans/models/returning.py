"""Predict which users will return."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.plans.models.splits import CUT_OFF, is_before
from dinemart.plans.views import read_visits_with_non_null
from dinemart.session import checkpoint

HORIZON_DAYS = 31

_LOOK_BACK_DAYS = (7, 14, 28, 56)


def user_return_prediction(
    spark: SparkSession, location: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the probability of a visit in the 31 days from ``cut_off``, for each user seen before it.

    A logistic regression is trained on examples as of 31 days earlier, whose labels are fully observed
    by the cut-off.
    """
    users = checkpoint(
        read_visits_with_non_null(spark, location, "user_id", "visit_date")
        .groupBy("user_id")
        .agg(
            F.count_if(is_before(cut_off)).alias("past_visits"),
            F.collect_set("visit_date").alias("days"),
        )
    )
    training_examples = _build_examples_as_of(users, cut_off - timedelta(HORIZON_DAYS))
    training = checkpoint(
        training_examples.select(array_to_vector("features").alias("features"), "label")
    )
    scoring_examples = _build_examples_as_of(users, cut_off)

    example_count, positive_count = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < positive_count < example_count:
        model = LogisticRegression(regParam=1e-3, maxIter=30).fit(training)
        # Score with column expressions: the model references its session, which is not serialisable
        # once a load has used it to observe a count.
        terms = (
            F.col("features")[index] * weight
            for index, weight in enumerate(model.coefficients.toArray())
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        probability = F.lit((positive_count + 1) / (example_count + 2))
    has_returned = (F.col("label") == 1).alias("came_back")
    return scoring_examples.select(
        "user_id", "past_visits", has_returned, probability.alias("return_probability")
    )


def _build_examples_as_of(users: DataFrame, as_of_date: date) -> DataFrame:
    """Build point-in-time ``features`` and a return-visit ``label`` for each user seen before ``as_of_date``."""
    days_ago = F.transform(
        "days", lambda visit_date: F.datediff(F.lit(as_of_date), visit_date)
    )
    past_offsets = F.col("past")

    def count_active_days(window_days: int) -> Column:
        return F.size(F.filter(past_offsets, lambda offset: offset <= window_days))

    recency = F.array_min(past_offsets)
    tenure = F.array_max(past_offsets)
    frequency = F.size(past_offsets) / (tenure - recency + 14)
    # The last feature is the expected number of active days since the user's last visit, at their usual frequency.
    features = [
        recency,
        frequency,
        *(count_active_days(days) for days in _LOOK_BACK_DAYS),
        recency * frequency,
    ]
    return (
        users.withColumn("past", F.filter(days_ago, lambda offset: offset > 0))
        .filter(F.size(past_offsets) > 0)
        .withColumn("features", F.array(*(F.log1p(feature) for feature in features)))
        .withColumn(
            "label",
            F.exists(days_ago, lambda offset: offset.between(1 - HORIZON_DAYS, 0)).cast(
                "double"
            ),
        )
    )
