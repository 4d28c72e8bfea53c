"""Tests for parsing and cleaning feed text against hand-computed values. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dinemart.functions.json_text import field_types, is_object, parse_object
from dinemart.functions.numbers import (
    parse_decimal,
    parse_place_id,
    parse_whole,
    total_sales,
)
from dinemart.functions.text import clean_answer, clean_list_value
from dinemart.functions.times import parse_utc_moment, parse_written_date
from dinemart.schemas import STRING, struct_of
from dinemart.sources.feeds import USER_FEED


@pytest.fixture(
    params=[("true", "UTC"), ("false", "America/New_York")],
    ids=["ansi_utc", "legacy_new_york"],
)
def check(spark, request):
    """Return a helper that asserts a function's output for each input, across ANSI modes and session time zones."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param[0])
    session.conf.set("spark.sql.session.timeZone", request.param[1])

    def assert_outputs(function, expected):
        input_df = session.range(1).select(
            F.explode(F.lit(list(expected))).alias("text")
        )
        assert (
            dict(input_df.select("text", function(F.col("text"))).collect()) == expected
        )

    return assert_outputs


def test_integer_parsing_truncates_fractions(check):
    check(
        parse_whole,
        {" 7 ": 7, "12.7": 12, "-0.9": 0, "+003": 3, "2147483647.9": 2**31 - 1},
    )
    check(
        parse_whole,
        dict.fromkeys([None, "", "?", "1e2", "1,72", "\t7", "7\n", "2147483648", "٣"]),
    )


def test_place_ids_parse_as_64_bit_integers(check):
    check(
        parse_place_id,
        {
            str(2**63 - 1): 2**63 - 1,
            str(-(2**63)): -(2**63),
            str(2**63): None,
            "0" * 40 + "5": 5,
        },
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([5e12, *[0.01] * 1000], 5e12 + 10),
        ([0.004, 0.004, -1.0], -0.99),
        ([1e308, 2.5], 1e308),
        ([None, math.nan, math.inf], None),
    ],
)
def test_total_sales_keeps_cent_precision_for_large_totals(spark, amounts, total):
    sales_df = spark.range(1).select(F.explode(F.lit(amounts)).alias("sales_amount"))
    assert sales_df.agg(total_sales()).first()[0] == total


def test_decimal_parsing_accepts_only_finite_numbers(check):
    check(parse_decimal, {"1250E-2": 12.5, " -.5 ": -0.5, "3.": 3.0})
    check(
        parse_decimal,
        dict.fromkeys(["NaN", "Infinity", "1e999", "$12.5", "1d", "0x10", "."]),
    )
    check(lambda text: parse_decimal(text, "float"), {"1.5": 1.5, "1e39": None})


def test_answers_and_list_values_are_cleaned_differently(check):
    check(
        clean_answer,
        {"A? b-C\td??": "aunknown_b_c_dunknownunknown", "É x": "é x", None: None},
    )
    check(
        clean_list_value,
        {"Wood-Fired Pizza?": "wood_fired pizza?", "ЩИ": "щи", None: None},
    )


def test_dates_ignore_offset_and_timestamps_convert_to_utc(check):
    check(
        parse_written_date,
        {
            "2020-05-10T23:30:00-05:00": date(2020, 5, 10),
            "2020-02-29": date(2020, 2, 29),
        },
    )
    timestamps = {
        "2020-05-10T23:30:00-05:00": datetime(2020, 5, 11, 4, 30),
        "2020-05-10 00:10:00.25+00:30": datetime(2020, 5, 9, 23, 40, 0, 250_000),
        "2020-03-08T02:30:00Z": datetime(2020, 3, 8, 2, 30),
        "2020-05-10": datetime(2020, 5, 10),
    }
    check(parse_utc_moment, timestamps)


@pytest.mark.parametrize("parse", [parse_written_date, parse_utc_moment])
def test_invalid_dates_parse_to_null(check, parse):
    check(
        parse,
        dict.fromkeys(
            [
                "2020-02-30",
                "2020-05-10 24:00:00",
                "2020-5-1",
                "10/05/2020",
                "2020-05-10T12:00",
                "",
            ]
        ),
    )


def test_line_must_be_exactly_one_json_object(check):
    check(
        is_object,
        dict.fromkeys(
            ["{}", ' {"a": [1, {"b": "}"}]} ', '{"a": "%s"}' % ("x\\n" * 50_000)], True
        ),
    )
    check(
        is_object,
        dict.fromkeys(
            ["", "null", "[{}]", "{} x", "{},{}", '{"a": 01}', '{"a": NaN}', '{"a": 1'],
            False,
        ),
    )


def test_unquoted_values_preserve_raw_text(check):
    lines = {
        '{"a": 12345678.0}': "12345678.0",
        '{"a": 1E+2}': "1E+2",
        '{"a": true}': "true",
        '{"A": 1}': None,
    }
    check(lambda line: parse_object(line, struct_of(a=STRING))["a"], lines)


def test_numbers_in_unexpected_array_or_object_stay_unquoted(check):
    def extract_fields(line):
        user = parse_object(line, USER_FEED.json_schema)
        return F.struct(
            user.budget, user.favCuisine, user.placeInteractionDetails.salesAmount
        )

    lines = {
        '{"budget" : [1, 2.50, "3"], "favCuisine": [4.0, 1E2]}': (
            '[1,2.5,"3"]',
            ["4.0", "1E2"],
            None,
        ),
        '{"budget": {"a": [{"]": -1}]}}': ('{"a":[{"]":-1}]}', None, None),
        '{"placeInteractionDetails": [{"salesAmount": [7]}, {"salesAmount": 7.50}]}': (
            None,
            None,
            ["[7]", "7.50"],
        ),
        '{"budget": [1}, "favCuisine": []}': (None, None, None),
    }
    check(extract_fields, lines)


def test_field_types_use_last_value_of_duplicate_key(check):
    line = '{"a": 1, "b": "[2]", "c": [], "a": null, "d": {"e": "f"}, "g": false, "h": -1.5}'
    types = [
        ("a", "null"),
        ("b", "string"),
        ("c", "array"),
        ("d", "object"),
        ("g", "boolean"),
        ("h", "number"),
    ]
    check(lambda text: F.sort_array(field_types(text)), {line: types})
