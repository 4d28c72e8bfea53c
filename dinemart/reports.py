"""Registry of jobs that can be run by name on a location: reports, models, trial loads and stream replays."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dinemart.plans import analysis
from dinemart.plans.estimates import audiences, quantiles
from dinemart.plans.feeds import deliveries, documents, lines
from dinemart.plans.geography import areas, neighbours
from dinemart.plans.guests import gaps, journeys, loyalty
from dinemart.plans.loading import catalog_trials, replay, trials
from dinemart.plans.maintenance import (
    audit,
    corrections,
    erasure,
    exports,
    repair,
    rollback,
    spellings,
)
from dinemart.plans.models import (
    duplicates,
    forecast,
    imputation,
    recommendations,
    returning,
    segments,
    visit_outcomes,
)
from dinemart.plans.networks import (
    circles,
    markets,
    similar_places,
    similar_users,
    standing,
)
from dinemart.plans.sales import distortions, outliers, periods, rankings, restatements
from dinemart.plans.tastes import amenities, cuisines
from dinemart.streaming import replays

Report = Callable[[SparkSession, str], DataFrame]

TOPICS: dict[str, tuple[Report, ...]] = {
    "Sales": (
        analysis.analytical_reports_run,
        rankings.top_places_per_cuisine,
        rankings.nth_place_per_cuisine,
        rankings.cuisine_place_sales,
        rankings.monthly_top_places,
        restatements.monthly_ranking_restatements,
        distortions.deduplicated_top_places,
        distortions.ranking_coverage,
        rankings.top_rated_places_per_cuisine,
        rankings.place_sales_concentration,
        periods.cuisine_sales_allocated,
        periods.sales_calendar_rollup,
        periods.place_rolling_sales,
        outliers.sales_amount_outliers,
    ),
    "Guests": (
        gaps.avg_visit_gap_on_day,
        gaps.daily_visit_gaps,
        journeys.visit_outings,
        journeys.next_place_transitions,
        loyalty.user_return_intervals,
        loyalty.cohort_retention,
        loyalty.user_rfm_scores,
        loyalty.segment_spend_cube,
    ),
    "Tastes and geography": (
        cuisines.favorite_cuisine_match,
        cuisines.cuisine_supply_demand,
        cuisines.untried_top_places,
        cuisines.favorite_cuisine_itemsets,
        amenities.payment_mismatch_by_place,
        amenities.parking_by_transport,
        areas.home_grid_sales,
        areas.place_catchment,
        neighbours.nearby_cuisine_fans,
    ),
    "Networks": (
        similar_places.similar_places,
        similar_users.approx_similar_users,
        circles.dining_circles,
        markets.place_communities,
        standing.place_flow_rank,
        standing.adjusted_place_ratings,
    ),
    "Estimates": (
        audiences.approx_cuisine_guests,
        audiences.approx_cuisine_audience_overlap,
        audiences.approx_busiest_places,
        quantiles.approx_spend_quantiles,
        quantiles.approx_gap_quantiles,
    ),
    "Models": (
        visit_outcomes.rating_prediction,
        visit_outcomes.visit_spend_prediction,
        recommendations.place_recommendations,
        segments.user_taste_segments,
        returning.user_return_prediction,
        imputation.unknown_budget_imputation,
        imputation.unknown_cuisine_inference,
        forecast.cuisine_visits_forecast,
        duplicates.duplicate_user_matching,
    ),
    "Feeds": (
        lines.pending_object_manifest,
        lines.user_json_read,
        lines.feed_line_quarantine,
        lines.feed_schema_drift,
        documents.visits_typed_and_checked,
        documents.user_field_quality,
        documents.user_profile_history,
        documents.place_attribute_changes,
        documents.place_attribute_history,
        deliveries.delivery_reconciliation,
        deliveries.delivery_schedule_audit,
        deliveries.same_day_return_visits,
        corrections.dropped_visit_corrections,
    ),
    "Stored tables": (
        audit.warehouse_integrity_audit,
        audit.late_visit_report,
        audit.place_bridges_preview,
        spellings.list_value_spellings,
        exports.place_directory,
        exports.visit_wide_table,
        exports.user_documents_export,
        exports.user_visit_pages_export,
    ),
    "Trial runs on a private copy": (
        catalog_trials.warehouse_init,
        catalog_trials.warehouse_catalog_attach,
        catalog_trials.catalog_visible_load,
        trials.place_details_load,
        trials.user_details_load,
        trials.user_profiles_upsert,
        trials.user_preferences_upsert,
        trials.visit_fact_append,
        trials.scheduled_load_cycle,
        trials.first_load_to_top_places,
        trials.deliveries_backfill,
        corrections.visit_corrections_merge,
        repair.fact_partition_repair,
        replay.quarantine_replay,
        rollback.visit_load_rollback,
        erasure.user_erasure,
    ),
    "Stream replays on a private copy": (
        replays.stream_pending_intake,
        replays.stream_place_bridges_upsert,
        replays.stream_user_profiles_upsert,
        replays.stream_visit_fact_append,
        replays.stream_top_places,
        replays.stream_cuisine_sales_windows,
        replays.stream_visit_gaps,
        replays.stream_unlisted_place_alerts,
    ),
}

REPORTS: dict[str, Report] = {
    report.__name__: report for reports in TOPICS.values() for report in reports
}


def get_report_parameters(report: Report) -> dict[str, object]:
    """Return a report's configurable parameters and their default values."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(report).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, int | float | str | date)
    }


def parse_parameters(report: Report, settings: Iterable[str]) -> dict[str, object]:
    """Turn texts such as ``n=5`` or ``cut_off=2021-03-01`` into the report's typed keyword arguments."""
    defaults = get_report_parameters(report)
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{report.__name__} has no parameter {name!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        param_type = type(defaults[name])
        kwargs[name] = (
            param_type.fromisoformat(raw_value)
            if issubclass(param_type, date)
            else param_type(raw_value)
        )
    return kwargs


def describe_reports() -> str:
    """Return help text listing the reports by topic, each with its docstring summary and parameters."""
    help_lines = []
    for topic, reports in TOPICS.items():
        help_lines.append(topic)
        for report in reports:
            help_lines.append(
                f"  {report.__name__:34}{inspect.getdoc(report).splitlines()[0]}"
            )
            help_lines.extend(
                f"{'':38}--set {name}={default}"
                for name, default in get_report_parameters(report).items()
            )
    return "\n".join(help_lines)
