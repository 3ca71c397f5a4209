"""Column expressions: tokenising, quote-aware splitting, number and time parsing."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from tablecraft.functions import (
    characters,
    day_month_year_timestamp,
    finite_double,
    log_timestamp,
    signed_whole,
    split_fields,
    split_outside_quotes,
    split_words,
    strict_double,
    whole_number,
)
from tablecraft.functions.text import OUTSIDE_QUOTES_SPACE


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, tokens",
    [
        (" p  q  ", ["", "p", "", "q"]),
        ("", [""]),
        ("   ", []),
        ("a\tb  c", ["a\tb", "", "c"]),
        ("😀héllo wörld.", ["😀héllo", "wörld."]),
        ("== Heading ==", ["==", "Heading", "=="]),
    ],
)
def test_split_words_follows_single_space_rules(spark, line, tokens):
    assert _one(spark, split_words, line) == tokens


def test_split_fields_keeps_or_drops_trailing(spark):
    assert _one(spark, lambda c: split_fields(c, "|"), "1|a||") == ["1", "a", "", ""]
    assert _one(spark, lambda c: split_fields(c, "|", keep_trailing=False), "1|a||") == ["1", "a"]
    assert _one(spark, lambda c: split_fields(c, "\t"), "") == [""]


def _regex_split(line):
    return re.split(OUTSIDE_QUOTES_SPACE, line)


@pytest.mark.parametrize(
    "line",
    [
        'h - - [01/Mar/2025:00:00:20 -0400] "GET /a b HTTP/1.0" 200 331',
        'h - - [01/Mar/2025:00:00:20 -0400] "GET /a',
        '"',
        "",
        " ",
        "a  b",
        'x "" y',
        '"a b" "c d"',
        'odd " quote " count " here',
        "a\u0001 \"b c\"",
    ],
)
def test_split_outside_quotes_matches_lookahead_rule(spark, line):
    assert _one(spark, split_outside_quotes, line) == _regex_split(line)


def test_characters_are_code_points(spark):
    assert _one(spark, characters, "a😀é\t") == ["a", "😀", "é", "\t"]
    assert _one(spark, characters, "") == []


def test_numbers_are_strict(spark):
    rows = spark.createDataFrame(
        [("1.5",), ("nan",), ("?",), ("",), (" 2",), ("1e999",), ("-3",), ("4.",), (None,), ("Infinity",), ("1d",)],
        "s string",
    )
    got = {r["s"]: (r["d"], r["f"]) for r in rows.select("s", strict_double("s").alias("d"), finite_double("s").alias("f")).collect()}
    assert got["1.5"] == (1.5, 1.5)
    assert got["-3"] == (-3.0, -3.0)
    assert got["4."] == (4.0, 4.0)
    for bad in ("nan", "?", "", " 2", None, "Infinity", "1d"):
        assert got[bad] == (None, None)
    assert got["1e999"][0] == float("inf") and got["1e999"][1] is None


def test_whole_numbers_in_range(spark):
    df = spark.createDataFrame([("1",), ("0",), ("2147483647",), ("2147483648",), ("-1",), ("007",), ("4.5",)], "s string")
    got = dict(df.select("s", whole_number("s", 1, 2**31 - 1).alias("w")).collect())
    assert got == {"1": 1, "0": None, "2147483647": 2147483647, "2147483648": None, "-1": None, "007": 7, "4.5": None}
    got = dict(df.select("s", signed_whole("s").alias("w")).collect())
    assert got["-1"] == -1 and got["4.5"] is None


def test_log_timestamp_keeps_clock_time(spark):
    assert _one(spark, log_timestamp, "[01/Mar/2025:00:00:20") == datetime.datetime(2025, 3, 1, 0, 0, 20)
    # 9 March 2025, 02:30 does not exist in US time zones; the clock time is kept as written
    assert _one(spark, log_timestamp, "[09/Mar/2025:02:30:00") == datetime.datetime(2025, 3, 9, 2, 30)
    for bad in ("[31/Feb/2025:00:00:20", "[01/Mar/2025:24:00:00", "01/Mar/2025:00:00:20", "[01/mar/2025:00:00:20", ""):
        assert _one(spark, log_timestamp, bad) is None


def test_day_month_year_timestamp(spark):
    df = spark.createDataFrame(
        [("3/2/2021", "7:04:00"), ("Date", "Time"), ("29/2/2021", "00:00:00"), ("01/12/2019", "23:59:59"), ("", "")],
        "d string, t string",
    )
    got = [r[0] for r in df.select(day_month_year_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got == [datetime.datetime(2021, 2, 3, 7, 4), None, None, datetime.datetime(2019, 12, 1, 23, 59, 59), None]


def test_durations_ignore_the_session_time_zone(spark):
    from tablecraft.functions import epoch_micros, whole_units_between

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 9 March 2025 lies in the New York daylight-saving gap
        df = spark.createDataFrame(
            [(datetime.datetime(2025, 3, 9, 1, 30), datetime.datetime(2025, 3, 9, 3, 30, 0, 500000))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        row = df.select(
            whole_units_between(F.col("a"), F.col("b"), 1).alias("s"),
            whole_units_between(F.col("a"), F.col("b"), 60).alias("m"),
            epoch_micros(F.col("b")).alias("us"),
        ).first()
        assert (row["s"], row["m"]) == (7200, 120)
        assert row["us"] == int((datetime.datetime(2025, 3, 9, 3, 30, 0, 500000) - datetime.datetime(1970, 1, 1)).total_seconds() * 1e6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_closing_line_terminators_are_text(spark):
    for end in ("\r", "\u0085", "\u2028", "\n"):
        df = spark.createDataFrame([(f"hello  {end}",)], "line string")
        assert df.select(split_words("line").alias("w")).first()["w"] == ["hello", "", end]
        assert df.select(strict_double(F.lit(f"4{end}")).alias("x")).first()["x"] is None


def test_second_sixty_is_no_time(spark):
    one = spark.range(1)
    assert one.select(log_timestamp(F.lit("[01/Mar/2025:23:59:60")).alias("t")).first()["t"] is None
    assert one.select(day_month_year_timestamp(F.lit("1/3/2025"), F.lit("23:59:60")).alias("t")).first()["t"] is None


def test_unquoted_request_keeps_its_first_character(spark):
    from tablecraft.plans.weblog import parse_access_log

    line = "host - - [01/Mar/2025:10:00:00 -0400] - 400 5"
    row = parse_access_log(spark.createDataFrame([(1, line)], "line_id long, line string")).first()
    assert row["method"] == "-"
