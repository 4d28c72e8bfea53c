"""End-to-end CLI tests, from warehouse initialisation to report output."""

from datetime import date

import pytest

from dinemart.cli import main
from dinemart.reports import REPORTS, parse_parameters
from dinemart.schemas import USER_DETAILS, USER_PROFILES
from tests.comparing import assert_same_rows
from tests.snapshots import list_data_files, make_document, write_rows


def test_end_to_end_from_init_to_reports(spark, bucket, tmp_path):
    def run_cli(*args):
        main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")], spark)

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    run_cli("init")
    run_cli("intake", "--bucket", bucket)
    run_cli("repair")
    run_cli("compact")
    run_cli("analyse", "--output", tmp_path / "out", "--nth", 2, "--day", "2020-05-10")
    assert_same_rows(
        read_output("out/top_places"), [("tex_mex", 8, 30.0), ("tex_mex", 7, 20.5)]
    )
    assert_same_rows(read_output("out/nth_place"), [("tex_mex", 7, 20.5)])
    assert_same_rows(read_output("out/visit_gaps"), [("U1", 16.5)])

    files_before = list_data_files(tmp_path / "out")
    with pytest.raises(FileExistsError):
        run_cli("analyse", "--output", tmp_path / "out")
    assert list_data_files(tmp_path / "out") == files_before

    run_cli("report", "place_directory", "--output", tmp_path / "directory")
    assert read_output("directory").count() == 2
    run_cli(
        "report",
        "nth_place_per_cuisine",
        "--set",
        "n=1",
        "--output",
        tmp_path / "leaders",
    )
    assert_same_rows(read_output("leaders"), [("tex_mex", 8, 30.0)])

    (tmp_path / "catalog.options").write_text("--database=dining\n--feed-views=feeds\n")
    run_cli("register", f"@{tmp_path}/catalog.options")
    sales_query = """
        SELECT servedCuisines, sum(salesAmount), max(CAST(visitDateTime AS LONG)) - min(CAST(visitDateTime AS LONG)) s
        FROM feeds.fct_user_place_interaction JOIN feeds.place_cuisines USING (placeId) JOIN feeds.users USING (userId)
        WHERE year = 2020 AND month = 5 AND day = 10
        GROUP BY servedCuisines
    """
    assert_same_rows(spark.sql(sales_query), [("tex_mex", 50.5, 59_400)])
    assert (
        spark.sql(
            "SELECT sum(sales_amount) FROM dining.fct_visits WHERE visit_day = 10"
        ).first()[0]
        == 50.5
    )


def test_stream_resumes_with_newly_landed_files(spark, warehouse, tmp_path):
    for delivery, budget in ((5, "Mid-Range"), (1, "Tight")):
        path = tmp_path / "landing" / "user_details.parquet" / f"{delivery}.parquet"
        write_rows(
            path,
            USER_DETAILS,
            [make_document(delivery, delivery, user_id="U1", budget=budget)],
        )
        main(
            [
                "stream",
                "profiles",
                "--landing",
                str(tmp_path / "landing"),
                "--warehouse",
                warehouse.location,
            ],
            spark,
        )
    assert_same_rows(
        warehouse.read(USER_PROFILES).select("user_id", "budget"), [("U1", "mid_range")]
    )


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())


def test_parse_parameters_converts_types_and_rejects_unknown_names():
    forecast = REPORTS["cuisine_visits_forecast"]
    assert parse_parameters(forecast, ["cut_off=2021-03-01"]) == {
        "cut_off": date(2021, 3, 1)
    }
    assert parse_parameters(REPORTS["nearby_cuisine_fans"], ["radius_km=2.5"]) == {
        "radius_km": 2.5
    }
    with pytest.raises(ValueError, match="it takes: cut_off"):
        parse_parameters(forecast, ["n=5"])
