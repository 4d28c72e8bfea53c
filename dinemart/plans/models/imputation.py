"""Impute values missing from the feeds: user budgets and place cuisines.

A 20% holdout of the labelled users or places is excluded from training, so accuracy can be measured on the output.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import valid_sales_amount, coalesce_zero
from dinemart.operators.joins import join_lookup
from dinemart.operators.ranking import first_per_group
from dinemart.plans.models.splits import is_in_holdout
from dinemart.plans.views import (
    BUDGET_CLASSES,
    read_user_budgets,
    read_known_values,
    read_visits_with_non_null,
)
from dinemart.schemas import (
    CATEGORICAL_FIELDS,
    PLACE_CUISINES,
    USER_CUISINES,
    USER_PROFILES,
)
from dinemart.session import checkpoint
from dinemart.sources.tables import read_table

_PREDICTOR_ATTRIBUTES = tuple(
    field for field in CATEGORICAL_FIELDS if field != "budget"
)
_SPENDING_FEATURES = ("bill_level", "bill_above_place")

# Pseudo-count of average bills, used to shrink a user's spending towards the baseline.
_PRIOR_BILLS = 2
# Pseudo-count of visits, used to shrink a cuisine's share of visits by users who prefer it towards the global share.
_PRIOR_VISITS = 20


def unknown_budget_imputation(spark: SparkSession, location: str) -> DataFrame:
    """Predict each user's budget class with logistic regression on their other profile attributes and spending."""
    attributes = (
        read_table(spark, location, USER_PROFILES)
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(*(F.min(field).alias(field) for field in _PREDICTOR_ATTRIBUTES))
    )
    users = (
        attributes.join(
            read_user_budgets(spark, location).withColumnRenamed(
                "budget", "known_budget"
            ),
            "user_id",
            "left",
        )
        .join(_build_spending_features(spark, location), "user_id", "left")
        .fillna(0.0, _SPENDING_FEATURES)
        .withColumn(
            "is_holdout", F.col("known_budget").isNotNull() & is_in_holdout("user_id")
        )
    )
    hasher = FeatureHasher(
        inputCols=[*_PREDICTOR_ATTRIBUTES, *_SPENDING_FEATURES],
        outputCol="features",
        numFeatures=1024,
    )
    users = checkpoint(
        hasher.transform(users).select(
            "user_id", "known_budget", "is_holdout", "features"
        )
    )

    training = users.filter(F.col("known_budget").isNotNull() & ~F.col("is_holdout"))
    classes = sorted(
        row.known_budget for row in training.select("known_budget").distinct().collect()
    )
    if len(classes) > 1:
        label = (F.array_position(F.lit(classes), F.col("known_budget")) - 1).cast(
            "double"
        )
        model = LogisticRegression(regParam=0.01, maxIter=25).fit(
            training.withColumn("label", label)
        )
        users = model.transform(users)
        predicted = F.lit(classes)[F.col("prediction").cast("int")]
    else:
        predicted = F.lit((classes or BUDGET_CLASSES)[0])
    return users.select(
        "user_id", "known_budget", "is_holdout", predicted.alias("predicted_budget")
    )


def unknown_cuisine_inference(spark: SparkSession, location: str) -> DataFrame:
    """Predict a cuisine for every visited place from its visitors' cuisine preferences.

    For each cuisine, the share of visits by users who prefer it is estimated from the labelled places.
    Naive Bayes then selects the cuisine that best explains a place's observed share. Places without
    usable visitor preferences fall back to the most frequent cuisine.
    """
    interactions = (
        read_visits_with_non_null(spark, location, "place_id")
        .groupBy("user_id", "place_id")
        .count()
    )
    # Weight sublinearly: repeat visitors are more informative than one-time visitors, but not proportionally so.
    interactions = checkpoint(interactions.withColumn("weight", F.sqrt("count")))
    place_cuisines = read_known_values(spark, location, PLACE_CUISINES)
    labelled_places = place_cuisines.select(
        "place_id", F.lit(True).alias("listed")
    ).distinct()
    places = checkpoint(
        interactions.groupBy("place_id")
        .agg(F.sum("weight").alias("visits"))
        .join(labelled_places, "place_id", "left")
        .withColumn("has_cuisine", F.col("listed").isNotNull())
        .withColumn("is_holdout", F.col("has_cuisine") & is_in_holdout("place_id"))
    )
    visits_by_preference = checkpoint(
        join_lookup(
            interactions, read_known_values(spark, location, USER_CUISINES), "user_id"
        )
        .groupBy("place_id", "cuisine")
        .agg(F.sum("weight").alias("fan_visits"))
    )

    labels = join_lookup(
        place_cuisines, places.filter(~F.col("is_holdout")), "place_id"
    )
    cuisines = checkpoint(
        _build_cuisine_profiles(
            labels, visits_by_preference, places.agg(F.sum("visits")).first()[0] or 1.0
        )
    )
    most_frequent = (
        cuisines.orderBy(F.desc("places"), "cuisine")
        .select("cuisine")
        .limit(1)
        .scalar()
    )

    class_share = F.col("share_at_home")
    global_share = F.col("share_anywhere")
    score = (
        F.log("places")
        + F.col("fan_visits") * F.log(class_share / global_share)
        + (F.col("visits") - F.col("fan_visits"))
        * F.log((1 - class_share) / (1 - global_share))
    )
    candidates = join_lookup(
        join_lookup(visits_by_preference, cuisines, "cuisine"),
        places.select("place_id", "visits"),
        "place_id",
    )
    predictions = first_per_group(
        candidates.withColumn("score", score),
        ["place_id"],
        [F.desc("score"), "cuisine"],
    )
    return places.join(
        predictions.select("place_id", "cuisine"), "place_id", "left"
    ).select(
        "place_id",
        "has_cuisine",
        "is_holdout",
        F.coalesce("cuisine", most_frequent).alias("predicted_cuisine"),
    )


def _build_spending_features(spark: SparkSession, location: str) -> DataFrame:
    """Compute each user's smoothed mean log bill relative to the global mean and to the visited places' means."""
    bill_count = F.col("bills")
    log_total = F.col("total")
    spending = checkpoint(
        read_visits_with_non_null(spark, location, "user_id", "place_id")
        .filter(valid_sales_amount() > 0)
        .groupBy("user_id", "place_id")
        .agg(F.count("*").alias("bills"), F.sum(F.log("sales_amount")).alias("total"))
    )
    mean_log_bill = F.sum(log_total) / F.sum(bill_count)
    global_mean = spending.agg(coalesce_zero(mean_log_bill)).first()[0]
    place_means = spending.groupBy("place_id").agg(mean_log_bill.alias("place_level"))
    return (
        join_lookup(spending, place_means, "place_id")
        .groupBy("user_id")
        .agg(
            *(
                (
                    F.sum(log_total - bill_count * baseline)
                    / (F.sum(bill_count) + _PRIOR_BILLS)
                ).alias(name)
                for name, baseline in zip(
                    _SPENDING_FEATURES,
                    (F.lit(global_mean), F.col("place_level")),
                    strict=True,
                )
            )
        )
    )


def _build_cuisine_profiles(
    labels: DataFrame, visits_by_preference: DataFrame, total_visits: float
) -> DataFrame:
    """Return each labelled cuisine's place count and the smoothed share of visits by users who prefer it.

    ``share_at_home`` covers the places labelled with that cuisine, and ``share_anywhere`` covers all places.
    """
    global_totals = visits_by_preference.groupBy("cuisine").agg(
        F.sum("fan_visits").alias("all_fan_visits")
    )
    class_totals = (
        labels.join(visits_by_preference, ["place_id", "cuisine"], "left")
        .groupBy("cuisine")
        .agg(
            F.count("*").alias("places"),
            F.sum("visits").alias("visits"),
            F.sum("fan_visits").alias("fan_visits"),
        )
    )
    global_share = (coalesce_zero("all_fan_visits") + 1) / (total_visits + 2)
    class_share = (coalesce_zero("fan_visits") + _PRIOR_VISITS * global_share) / (
        F.col("visits") + _PRIOR_VISITS
    )
    return class_totals.join(global_totals, "cuisine", "left").select(
        "cuisine",
        "places",
        class_share.alias("share_at_home"),
        global_share.alias("share_anywhere"),
    )
