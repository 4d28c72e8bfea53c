"""Command-line interface with one subcommand per job, for use from a shell, ``spark-submit`` or a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from dinemart.plans.analysis import analytical_reports_run
from dinemart.plans.guests.gaps import DEFAULT_DAY
from dinemart.plans.loading.jobs import (
    backfill_preferences,
    load_documents,
    load_place_feed,
    load_user_feed,
    run_load_cycle,
)
from dinemart.plans.loading.replay import replay_quarantine
from dinemart.plans.loading.setup import attach_warehouse, initialise_warehouse
from dinemart.plans.maintenance.compaction import compact_visits
from dinemart.plans.maintenance.corrections import merge_corrections
from dinemart.plans.maintenance.erasure import erase_users
from dinemart.plans.maintenance.repair import repair_visits
from dinemart.plans.maintenance.rollback import roll_back_loads
from dinemart.reports import REPORTS, describe_reports, parse_parameters
from dinemart.schemas import (
    ERASURE_REQUESTS,
    PLACE_DETAILS,
    QUARANTINE_CORRECTIONS,
    USER_DETAILS,
)
from dinemart.session import LARGE_STATE_SETTINGS, build_session
from dinemart.sources.catalog import register_feed_views
from dinemart.sources.outputs import write_report
from dinemart.sources.tables import read_table
from dinemart.streaming.intake import start_intake
from dinemart.streaming.live import STREAMS, start_from_landing


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using ``spark`` if given or otherwise a session built with the library's settings."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dinemart").setLevel(logging.INFO)
    job(spark or build_session(settings=LARGE_STATE_SETTINGS), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dinemart",
        description="Load, look after and query the dining warehouse.",
        epilog="@FILE stands for the options in FILE, one per line, such as --warehouse=/data/dining.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., object], help_text: str
    ) -> argparse.ArgumentParser:
        """Register a subcommand for ``job``. Each option's ``dest`` must match a parameter name of the job."""
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--warehouse",
            dest="location",
            required=True,
            help="folder or URI of the tables",
        )
        return subparser

    init = add_command(
        "init", initialise_warehouse, "drop the seven tables and create them empty"
    )
    init.add_argument(
        "--database", help="also list them in this database of the catalog"
    )
    register = add_command(
        "register",
        _run_register,
        "take up tables that another process wrote, and list them in the catalog",
    )
    register.add_argument("--database", required=True)
    register.add_argument(
        "--feed-views",
        metavar="DATABASE",
        help="also show them there under the feeds' own names",
    )

    for command_parser in (
        add_command("load-places", load_place_feed, "load a place feed"),
        add_command("load-users", load_user_feed, "load a user feed with its visits"),
    ):
        command_parser.add_argument(
            "--feed",
            dest="feed_path",
            required=True,
            help="JSON Lines file, folder or glob",
        )

    cycle = add_command("cycle", run_load_cycle, "load all pending files of both feeds")
    intake = add_command(
        "intake", _run_intake, "load the pending files that no earlier intake has taken"
    )
    intake.add_argument("--max-files-per-batch", type=int)
    for command_parser in (cycle, intake):
        command_parser.add_argument(
            "--bucket", required=True, help="folder or URI that holds pending/"
        )

    stream = add_command(
        "stream",
        _run_stream,
        "keep tables or a report current from the files that land",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder or URI with a <table>.parquet folder per input",
    )
    for command_parser in (intake, stream):
        command_parser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '2 hours'",
        )

    for command_parser in (
        add_command(
            "backfill",
            _run_backfill,
            "load missed deliveries into the preference tables, the latest winning",
        ),
        add_command(
            "correct",
            _run_corrections,
            "merge delivered visits so that the latest bill wins",
        ),
        documents := add_command(
            "load-documents",
            _run_load_documents,
            "load the parsed documents of both feeds",
        ),
        add_command(
            "replay",
            _run_replay,
            "load the quarantine entries that their source has corrected",
        ),
        add_command(
            "erase", _run_erasure, "remove the users on a request list from every table"
        ),
    ):
        command_parser.add_argument(
            "--landing",
            required=True,
            help="folder or URI with a <table>.parquet per input",
        )
    documents.add_argument(
        "--database", help="first list the tables in this database, if it lacks them"
    )

    rollback = add_command(
        "rollback", roll_back_loads, "withdraw the visits that were stored in a period"
    )
    for flag in ("--start", "--end"):
        rollback.add_argument(
            flag,
            type=datetime.fromisoformat,
            required=True,
            help="UTC; the end is left out",
        )

    repair = add_command(
        "repair",
        repair_visits,
        "remove repeated and keyless visits and refile misfiled ones",
    )
    repair.add_argument(
        "--target", help="write the repaired table to this new location instead"
    )
    add_command("compact", compact_visits, "merge the small files of the visit table")

    analyse = add_command(
        "analyse",
        analytical_reports_run,
        "write the top-three, n-th place and visit-gap reports",
    )
    analyse.add_argument("--output", required=True, help="folder for the three reports")
    analyse.add_argument("--nth", dest="n", type=int, default=3)
    analyse.add_argument("--day", default=DEFAULT_DAY, help="YYYY-MM-DD")

    report = add_command(
        "report", _run_report, "run one report by name; the warehouse is only read"
    )
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    report.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    report.epilog = describe_reports()
    return parser


def _run_register(
    spark: SparkSession, location: str, database: str, feed_views: str | None
) -> None:
    attach_warehouse(spark, location, database)
    if feed_views:
        register_feed_views(spark, location, database, feed_views)


def _run_intake(spark: SparkSession, **options) -> None:
    start_intake(spark, **options).awaitTermination()


def _run_stream(spark: SparkSession, name: str, **options) -> None:
    start_from_landing(spark, STREAMS[name], **options).awaitTermination()


def _run_backfill(spark: SparkSession, location: str, landing: str) -> None:
    backfill_preferences(read_table(spark, landing, USER_DETAILS), location)


def _run_corrections(spark: SparkSession, location: str, landing: str) -> None:
    merge_corrections(read_table(spark, landing, USER_DETAILS), location).groupBy(
        "merge_action"
    ).count().show()


def _run_load_documents(
    spark: SparkSession, location: str, landing: str, database: str | None
) -> None:
    load_documents(
        *(read_table(spark, landing, spec) for spec in (USER_DETAILS, PLACE_DETAILS)),
        location,
        database,
    )


def _run_replay(spark: SparkSession, location: str, landing: str) -> None:
    replay_quarantine(
        read_table(spark, landing, QUARANTINE_CORRECTIONS), location
    ).groupBy("outcome").count().show()


def _run_erasure(spark: SparkSession, location: str, landing: str) -> None:
    erase_users(read_table(spark, landing, ERASURE_REQUESTS), location)


def _run_report(
    spark: SparkSession,
    location: str,
    name: str,
    output: str | None,
    settings: Sequence[str],
) -> None:
    report = REPORTS[name]
    report_df = report(spark, location, **parse_parameters(report, settings))
    if output:
        write_report(report_df, output)
    else:
        report_df.show()
