import json
from datetime import UTC, date, datetime

import pytest

from hoopmart.functions import dates, json_text, league, numbers, text
from tests.builders import make_df_from_tuples


@pytest.fixture
def check(spark):
    """Assert that a SQL expression over the string column ``value`` maps each input to its expected result."""

    def assert_expr_results(expr: str, cases: dict) -> None:
        input_df = make_df_from_tuples(
            spark, [(value,) for value in cases], value="string"
        )
        assert dict(map(tuple, input_df.selectExpr("value", expr).collect())) == cases

    return assert_expr_results


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "tab\tline\n",
        "é 🏀",
        "",
        None,
        -3,
        0.1,
        1e-9,
        date(2025, 1, 5),
    ]
    assert list(spark.range(1).selectExpr(*map(text.literal, values)).first()) == values
    timestamp = datetime(2025, 1, 5, 12, 0, 0, 250, tzinfo=UTC)
    assert (
        spark.sql(f"SELECT unix_micros({text.literal(timestamp)})").first()[0]
        == 1736078400000250
    )


def test_whitespace_functions_handle_unicode(check):
    check(
        text.trim_whitespace("value"),
        {" a  b\t\n": "a  b", "\xa0x　": "x", "​x": "​x", " \x85": "", None: None},
    )
    check(text.is_blank("value"), {None: True, "": True, " \n": True, " 0 ": False})
    check(text.normalize_whitespace("value"), {" A \t vs.\xa0 B ": "A vs. B", " ": ""})


def test_integer_parsing_truncates_toward_zero(check):
    valid_cases = {
        "7": 7,
        "2.9": 2,
        "-2.9": -2,
        "\xa012 ": 12,
        "1e3": 1000,
        ".5": 0,
        "2147483647.9": 2147483647,
    }
    invalid_cases = dict.fromkeys(
        ["n/a", "45%", "NaN", "1d", "0x10", "1 2", "2147483648", "1e999", ".", "٣"]
    )
    check(
        numbers.parse_truncated_integer("value", "int"),
        {**valid_cases, **invalid_cases, "": 0, " ": 0, None: 0},
    )
    check(
        numbers.parse_truncated_integer("value", "bigint"),
        {"9007199254740993.99999999999999999999": 9007199254740993, "1e19": None},
    )


def test_doubles_must_be_finite(check):
    invalid_cases = dict.fromkeys(["NaN", "Infinity", "1e999", "1.5f", "45%"], "NaN")
    check(
        f"string({numbers.parse_double_or_nan('value')})",
        {"0.5": "0.5", " -3 ": "-3.0", "5e-1": "0.5", " ": None, **invalid_cases},
    )


def test_ratio_rounds_half_away_from_zero(check):
    ratio_expr = numbers.rounded_ratio(
        "bigint(split(value, '/')[0])", "bigint(split(value, '/')[1])", 2
    )
    check(
        ratio_expr,
        {"107/40": 2.68, "-107/40": -2.68, "201/200": 1.01, "1/3": 0.33, "5/0": 0.0},
    )


def test_playing_time_parsing(check):
    cases = {
        "12:34": (754, "clock"),
        "1:75": (135, "clock"),
        "0:0-48": (4, "repaired"),
        "-7:15": (435, "repaired"),
        "PT14:20x": (860, "repaired"),
        "25.000000:13": (13, "repaired"),
        "23": (1380, "minutes_only"),
        "-5": (300, "minutes_only"),
        "99999999999:00": (0, "clock"),
        "n/a": (0, "invalid"),
        "": (0, "blank"),
    }
    check(
        f"({league.parse_playing_seconds('value')}, {league.playing_time_parse_status('value')})",
        cases,
    )


def test_date_parsing(check):
    expected_date = date(2025, 1, 5)
    invalid_cases = dict.fromkeys(["2025-02-30", "01/05/2025", "2025", "2025-01", None])
    padded_dates = [" 2025-01-05", "2025-01-05\n", "2025-01-05T19:30:00"]
    check(
        dates.parse_strict_date("value"),
        {
            "2025-01-05": expected_date,
            "2025-1-5": expected_date,
            **dict.fromkeys(padded_dates),
            **invalid_cases,
        },
    )
    check(
        dates.parse_date_prefix("value"),
        {
            "2025-1-5": expected_date,
            **dict.fromkeys(padded_dates, expected_date),
            **invalid_cases,
        },
    )


def test_utc_timestamp_parsing_and_hour_truncation(check):
    invalid_timestamps = [
        "2025-01-05T24:00:00Z",
        "2025-01-05T12:00:60Z",
        "2025-01-05T12:00:00",
        "2025-02-30T00:00:00Z",
        "just now",
    ]
    hour_expr = f"unix_seconds({dates.truncate_to_utc_hour(dates.parse_utc_timestamp('value'))})"
    check(
        hour_expr,
        {
            "2025-01-05T12:59:59Z": 1736078400,
            "1969-12-31T23:30:00Z": -3600,
            **dict.fromkeys(invalid_timestamps),
        },
    )


def test_season_starts_in_october(check):
    check(
        dates.season_of_date("date(value)"),
        {"2009-10-01": "2009-10", "2009-09-30": "2008-09", "2000-01-01": "1999-00"},
    )


def test_team_full_name(check):
    name_expr = league.team_full_name("split(value, '/')[0]", "split(value, '/')[1]")
    check(
        name_expr,
        {
            " Avon /Owls": "Avon Owls",
            "Avon/": "Avon",
            "/Owls": "Owls",
            "avon/Team AVON": "Team AVON",
            "/": "",
        },
    )


def test_derives_playoff_round_and_game_type_from_game_id(check):
    check(
        league.playoff_round("value"),
        {"0042400401": 4, "0040000087": None, "0042400501": None, "004": None},
    )
    check(
        league.game_type("NULL", "value"),
        {"0012400001": "preseason", "0052400001": "play_in", "123": "unknown"},
    )


def test_strict_json_parsing_requires_single_complete_object(check):
    # Synthetic JSON, intentionally malformed.
    malformed_json = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '{"b": tru, "a": 1}',
        '{"a": 1, "b": NaN}',
    ]
    non_objects = ['[{"a": 1}]', "null", "7", "", None]
    valid_cases = {
        ' {"a": 1, "c": [2]}\n': (1, None),
        '{"a": "one", "b": 2}': (None, 2),
        '{"A": 1}': (None, None),
    }
    check(
        json_text.parse_strict_json("value", "struct<a: int, b: int>"),
        {**valid_cases, **dict.fromkeys(malformed_json + non_objects)},
    )


def test_ascii_json_matches_json_dumps(check):
    values = [
        "plain",
        'a "b" / \\',
        "\b\f\n\r\t\x01\x1f\x7f",
        "é  🏀",
        "\\uABCD \\\xc9",
        None,
    ]
    check(
        json_text.to_ascii_json("struct(value)"),
        {
            value: json.dumps({"value": value}, separators=(",", ":"))
            for value in values
        },
    )
