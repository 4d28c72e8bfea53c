"""Detect spelling variants of the same value in the list tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup
from dinemart.plans.views import union_list_tables
from dinemart.schemas import PLACE_LISTS, USER_LISTS
from dinemart.session import checkpoint


def list_value_spellings(spark: SparkSession, location: str) -> DataFrame:
    """Return values that differ only in spaces or punctuation, each with its table's most frequent spelling.

    The load preserves spaces, so ``noodle bar`` and ``noodle_bar`` are ranked as two cuisines. Use this
    report to get the values corrected upstream.
    """
    group_keys = ["table_name", "letters"]
    spellings = checkpoint(
        union_list_tables(spark, location, (*USER_LISTS, *PLACE_LISTS))
        .groupBy("table_name", "attr_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("letters", F.regexp_replace("attr_value", r"[^\p{L}\p{N}]", ""))
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), "attr_value"))["attr_value"]
    conflicts = (
        spellings.filter(F.col("letters") != "")
        .groupBy(*group_keys)
        .agg(most_frequent.alias("preferred_value"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    return join_lookup(spellings, conflicts, group_keys).select(
        "table_name", "attr_value", "row_count", "preferred_value"
    )
