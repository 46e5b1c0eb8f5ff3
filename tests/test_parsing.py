import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.functions import parsing
from kerbline.functions.text import fingerprint, tidy
from tests.helpers import make_df_from_columns, parse_date, parse_datetime

# Per parser: valid inputs with expected values, and synthetic invalid inputs that must parse to null.
CASES = {
    parsing.parse_count: (
        {"0": 0, "02": 2, " 1 ": 1, "-1": -1, "+3": 3, "2147483647": 2**31 - 1},
        [
            "",
            " ",
            "?",
            "1.7",
            "1.0",
            "1e1",
            "two",
            "\t1",
            "1\n",
            "٣",
            "1 1",
            "2147483648",
        ],
    ),
    parsing.parse_id: ({"4294967296": 2**32, " 007": 7}, ["7e", "9223372036854775808"]),
    parsing.parse_coordinate: (
        {"33.25": 33.25, "-.5": -0.5, "5.": 5.0, " 1E1 ": 10.0, "0": 0.0},
        ["", ".", "NaN", "Infinity", "1e999", "1d", "0x1p3", "33,25"],
    ),
    parsing.parse_feed_date: (
        {
            "2024-02-29T00:00:00.000": parse_date("2024-02-29"),
            "2023-05-01": parse_date("2023-05-01"),
        },
        [
            "",
            "2023",
            "2023-5-1",
            "2023-02-29",
            " 2023-05-01",
            "05/01/2023",
            "0000-01-01",
        ],
    ),
    parsing.parse_export_date: (
        {"02/29/2020": parse_date("2020-02-29")},
        [
            "02/29/2022",
            "13/04/2021",
            "2/9/2020",
            "02/09/2020 ",
            "02/09/2020\n",
            "2020-07-19",
        ],
    ),
    parsing.parse_minute_of_day: (
        {"0:00": 0, "9:05": 545, "09:05": 545, "23:59": 1439},
        ["24:00", "7:65", "9:5", "9.15", "1430", "9:05:00", " 9:05", "9:05\n", "noon"],
    ),
}


def evaluate(spark, texts, expression):
    df = make_df_from_columns(spark, text=pa.array(texts, pa.string()))
    return dict(df.select("text", expression).collect())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize("parse", CASES)
def test_parsers_accept_only_strict_formats(spark, parse):
    valid_cases, invalid_inputs = CASES[parse]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    assert evaluate(spark, list(expected), parse("text")) == expected


def test_timestamp_preserves_time_in_session_timezone_dst_gap(spark):
    timestamp = parsing.event_timestamp(
        parsing.date_literal(parse_date("2021-03-14")), "text"
    )
    assert evaluate(spark, ["2:30", "noon"], timestamp) == {
        "2:30": parse_datetime("2021-03-14 02:30"),
        "noon": None,
    }


def test_tidy_normalises_only_spaces_and_case(spark):
    expected = {"  éve   lane ": "ÉVE LANE", "a\tb": "A\tB", "  ": "", None: None}
    assert evaluate(spark, list(expected), tidy("text")) == expected


def test_fingerprint_distinguishes_rows_with_ambiguous_concatenation(spark):
    a = ["ab", "a", None, "", "null", 'a","', None]
    b = ["", "b", "ab", "ab", "ab", "b", None]
    distinct_count_df = make_df_from_columns(spark, a=a, b=b).select(
        F.count_distinct(fingerprint(["a", "b"]))
    )
    assert distinct_count_df.first()[0] == len(a)
