"""Test parsing strings into typed values. The malformed inputs are synthetic."""

import datetime

import pytest
from pyspark.sql.functions import col

from farestage.functions import parsing, search, ticket
from tests import made_up
from tests.comparison import assert_same_rows
from tests.made_up import INFINITY, INT_MAX, NAN

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "x",
    "1,250",
    "1 2",
    "0x10",
    "\t5",
    "5\n",
    "٣",
    "+",
    ".",
]

CASES = {
    parsing.integer: {
        "12": 12,
        " +007 ": 7,
        "1.9": 1,
        "-1.9": -1,
        "5.": 5,
        "2147483647.9": INT_MAX,
        "-2147483648": -INT_MAX - 1,
        "2147483648": None,
        "9" * 40: None,
        "1e3": None,
        "NaN": None,
    },
    parsing.strict_integer: {" -12 ": -12, "2.0": None, "2147483648": None},
    parsing.number: {
        " 7.5 ": 7.5,
        ".5": 0.5,
        "5.": 5.0,
        "-2E-1": -0.2,
        "NaN": NAN,
        "-Infinity": -INFINITY,
        "nan": None,
        "3d": None,
        "1e": None,
        "12 km": None,
    },
    parsing.date: {
        "2024-02-29": datetime.date(2024, 2, 29),
        "0001-01-01": datetime.date.min,
        "2023-02-29": None,
        "0000-01-01": None,
        "2023-6-1": None,
        "2023-06-01 10:00": None,
        " 2023-06-01": None,
        "01/06/2023": None,
    },
    parsing.clock_time: {
        "00:00": "00:00",
        "23:59": "23:59",
        "24:00": None,
        "8:45": None,
    },
    parsing.minute_of_day: {"00:00": 0, "23:59": 1439, "08:60": None, "08:45:00": None},
}


def parse_all(spark, parser, inputs) -> list:
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return df.select("text", parser(col("text"))).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_parsing_is_consistent_in_ansi_and_legacy_modes(spark, read, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = dict.fromkeys(UNPARSEABLE_VALUES) | CASES[read]
    assert_same_rows(parse_all(session, read, expected), expected.items())


def test_stage_name_uppercases_and_trims_only_outer_spaces(spark):
    expected = {
        " old  mill ": "OLD  MILL",
        "\tx ": "\tX",
        "   ": "",
        "": None,
        "straße": "STRASSE",
    }
    assert_same_rows(parse_all(spark, parsing.stage_name, expected), expected.items())


def test_search_text_splits_into_terms(spark):
    expected = {
        None: [],
        '  "" ': [],
        "mill  old mill": ["MILL", "OLD"],
        'a"b c"d': ["A", "B C", "D"],
        '"a b" "c d': ["A B", "C", "D"],
        'o"k': ["OK"],
        ".* a_%": [".*", "A_%"],
    }
    assert_same_rows(parse_all(spark, search.terms, expected), expected.items())


def test_issue_time_preserves_wall_clock_time_in_dst_gap(spark):
    dst_gap_ticket = made_up.ticket(date="2023-03-12", time="02:30")
    df = made_up.make_df(spark, "tickets", [dst_gap_ticket]).select(
        ticket.issue_time(), ticket.hour_of_day(), ticket.week_start()
    )
    assert df.first() == (
        datetime.datetime(2023, 3, 12, 2, 30),
        2,
        datetime.date(2023, 3, 6),
    )
