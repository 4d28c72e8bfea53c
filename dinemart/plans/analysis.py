"""Analysis job that generates the three standard reports in a single run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import union_all
from dinemart.plans.guests.gaps import DEFAULT_DAY, get_visit_gaps_for_day
from dinemart.plans.sales.rankings import (
    TOP_PLACES,
    select_nth_place,
    build_leaderboard_from_storage,
    select_top_places,
)
from dinemart.session import checkpoint, new_scratch_path, run_concurrently
from dinemart.sources.outputs import write_report
from dinemart.sources.storage import StoragePath

REPORTS = ("top_places", "nth_place", "visit_gaps")


def analytical_reports_run(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    n: int = 3,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """Write the top-three, n-th place and visit-gap reports to separate directories under ``output``.

    Nothing is written if any of the three directories already exists. Both rankings share a single
    scan of the visits. Returns the union of the three reports, read back from storage.
    """
    output = output or new_scratch_path(spark, "reports")
    report_paths = [StoragePath(spark, output) / name for name in REPORTS]
    if existing_paths := [str(path) for path in report_paths if path.exists()]:
        raise FileExistsError(f"reports exist already: {', '.join(existing_paths)}")

    gaps = get_visit_gaps_for_day(spark, location, day)
    leaderboard = checkpoint(
        build_leaderboard_from_storage(spark, location, max(n, TOP_PLACES))
    )
    reports = (select_top_places(leaderboard), select_nth_place(leaderboard, n), gaps)
    write_tasks = [
        partial(write_report, df, str(path))
        for df, path in zip(reports, report_paths, strict=True)
    ]
    written = run_concurrently(spark, write_tasks)
    combined = union_all(
        df.withColumn("report", F.lit(name))
        for name, df in zip(REPORTS, written, strict=True)
    )
    metric = F.coalesce("total_sales", "avg_hrs").alias("figure")
    return combined.select("report", "cuisine", "place_id", "user_id", metric)
