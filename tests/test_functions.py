"""Table-driven tests for the column functions. The unparseable values are synthetic."""

import csv
import io
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.functions import csv_text, geo, money, parsing, rules, text
from cartlake.plans.gold import dim_date
from tests.support import create_df, haversine_km


def assert_function_results(spark, function, schema, cases):
    """Check `function` against `cases`, which maps an argument tuple or single argument to the expected result."""
    df = create_df(
        spark, schema, (case if isinstance(case, tuple) else (case,) for case in cases)
    )
    results = df.select(function(*map(F.col, df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def test_parses_timestamps(spark):
    timestamp = datetime(2017, 10, 2, 10, 56, 33)
    valid = dict.fromkeys(
        ["2017-10-02 10:56:33", "2017-10-02T10:56:33", "  2017-10-02 10:56:33 "],
        timestamp,
    )
    invalid = [
        None,
        "",
        "n/a",
        "02/10/2017 10:56",
        "0000-00-00 00:00:00",
        "2017-02-30",
        "2017",
        "10:56",
        "now",
    ]
    cases = {**valid, "2017-10-02": datetime(2017, 10, 2), **dict.fromkeys(invalid)}
    assert_function_results(spark, parsing.read_time, "text string", cases)


def test_parses_numbers(spark):
    valid = {"12.90": 12.9, " -0.50 ": -0.5, "+3": 3.0, "5.": 5.0, ".5": 0.5}
    invalid = [
        None,
        "",
        ".",
        "n/a",
        "12,90",
        "$ 12.90",
        "NaN",
        "Infinity",
        "1e3",
        "1d",
        "0x10",
    ]
    assert_function_results(
        spark, parsing.read_number, "text string", valid | dict.fromkeys(invalid)
    )


def test_parses_integers(spark):
    valid = {
        " 12 ": 12,
        "+7": 7,
        "007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [None, "", "n/a", "3.7", "3.0", "2147483648", "1e3"]
    assert_function_results(
        spark, parsing.read_whole_number, "text string", valid | dict.fromkeys(invalid)
    )


def test_weight_class(spark):
    cases = {
        -1: "Light",
        0: "Light",
        1999: "Light",
        2000: "Medium",
        9999: "Medium",
        10000: "Heavy",
        None: "Heavy",
    }
    assert_function_results(spark, rules.weight_class, "grams int", cases)


def test_volume_is_exact_up_to_64_bits(spark):
    max_int = 2**31 - 1
    cases = {
        (2, 3, 4): 24,
        (2000, 2000, 2000): 8 * 10**9,
        (max_int, max_int, 2): max_int**2 * 2,
        (max_int, max_int, 3): None,
    }
    assert_function_results(spark, rules.volume, "a int, b int, c int", cases)


def test_sentiment(spark):
    cases = {
        0: "Negative",
        2: "Negative",
        3: "Neutral",
        4: "Positive",
        10: "Positive",
        None: "Negative",
    }
    assert_function_results(spark, rules.sentiment, "score int", cases)


def test_has_comment_counts_code_points(spark):
    cases = {
        None: None,
        "": False,
        "a": False,
        "\U0001f4e6": False,
        "  ": True,
        "e\u0301": True,
    }
    assert_function_results(spark, rules.has_comment, "message string", cases)


def test_is_high_ticket(spark):
    assert_function_results(
        spark,
        rules.is_high_ticket,
        "price double",
        {500.0: False, 500.01: True, None: False},
    )


def test_speed_class(spark):
    flash = "Flash (<48h)"
    standard = "Standard (1w)"
    slow = "Slow (>1w)"
    cases = {-3: flash, 2: flash, 3: standard, 7: standard, 8: slow, None: slow}
    assert_function_results(spark, rules.speed_class, "days int", cases)


def test_delivery_status(spark):
    overdue = "2018-06-30 23:59:59"
    due_now = "2018-07-01 00:00:00"
    cases = {
        ("canceled", 5, overdue): "Canceled",
        ("delivered", 1, overdue): "Delivered Late",
        ("delivered", 0, overdue): "Delivered OnTime",
        ("delivered", None, overdue): "Delivered OnTime",
        ("Delivered", 1, overdue): "Delayed In Transit",
        (None, None, overdue): "Delayed In Transit",
        ("shipped", None, due_now): "In Transit OnTime",
        ("shipped", None, None): "In Transit OnTime",
    }
    as_of = datetime(2018, 7, 1, tzinfo=UTC)
    schema = "status string, delay int, promised timestamp"
    assert_function_results(
        spark, lambda *columns: rules.delivery_status(*columns, as_of), schema, cases
    )


def test_dim_date_matches_python_datetime(spark):
    days = dim_date(spark).collect()
    assert (len(days), days[0].date_key, days[-1].date_key) == (
        3653,
        date(2016, 1, 1),
        date(2025, 12, 31),
    )
    for day, *attributes in days:
        weekday = [day.isoweekday() % 7 + 1, f"{day:%A}", day.weekday() >= 5]
        assert attributes == [
            day.year,
            day.month,
            day.day,
            (day.month + 2) // 3,
            *weekday,
            day.month >= 11,
        ]


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([0.1] * 10, "1.00", 0.1),
        ([1.0, 1.01], "2.01", 1.01),
        ([-1.0, -1.01, None], "-2.01", -1.01),
        ([1234567.5, 0.0, 0.0], "1,234,567.50", 411522.5),
        ([1e15, 0.01, -1e15], "0.01", 0.0),
        ([None], None, None),
    ],
)
def test_money_is_exact_and_rounds_half_up(spark, amounts, total, mean):
    df = create_df(spark, "amount double", zip(amounts))
    sum_col = money.total("amount")
    assert df.agg(
        money.format_amount(sum_col), money.rounded_mean(sum_col, F.count("amount"), 2)
    ).first() == (total, mean)


def test_normalizes_names(spark):
    spellings = ["são luz", "sa\u0303o luz", " SÃO \t LUZ "]
    cases = {
        **dict.fromkeys(spellings, "sao luz"),
        "Sao-Luz": "sao-luz",
        "d'Or": "d'or",
        " ": "",
        None: None,
    }
    assert_function_results(spark, text.plain_name, "city string", cases)


def test_tokenizes_text(spark):
    cases = {
        "O\u0301timo,ótimo": ["ótimo"] * 2,
        "a1b\U0001f4e6c\nd": list("abcd"),
        "10!": [],
        None: None,
    }
    assert_function_results(spark, text.words, "message string", cases)


def test_great_circle_distance(spark):
    routes = [
        (-23.5, -46.6, -22.9, -43.2),
        (10, 179.9, 10, -179.9),
        (45, 0, -45, 180),
        (-23.5, -46.6, -23.5, -46.6),
    ]
    df = create_df(
        spark, "a double, b double, c double, d double", [*routes, (None, 0, 0, 0)]
    )
    *distances, null_distance = (
        row[0] for row in df.select(geo.great_circle_km(*"abcd")).collect()
    )
    assert distances == pytest.approx(
        [haversine_km(route[:2], route[2:]) for route in routes]
    )
    assert (distances[-1], null_distance) == (0, None)


def split_csv_files(spark, contents):
    parsed_col = F.transform(
        csv_text.records(F.col("content")), lambda record: csv_text.fields(record)
    )
    return [
        row[0]
        for row in create_df(spark, "content string", zip(contents))
        .select(parsed_col)
        .collect()
    ]


@st.composite
def csv_files(draw):
    """Generate records containing special characters, along with their serialized CSV text."""
    values = st.text('a ,"\n\r\\$1\U0001f4e6', max_size=5)
    records = draw(st.lists(st.lists(values, min_size=1, max_size=4), max_size=4))
    newline = draw(st.sampled_from(["\n", "\r\n"]))
    quoting = draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        lines += [buffer.getvalue().removesuffix("\r\n")] + [""] * draw(
            st.integers(0, 1)
        )
    return records, newline.join(lines)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(files=st.lists(csv_files(), min_size=10, max_size=20))
def test_csv_text_round_trips_csv_writer_output(spark, files):
    assert split_csv_files(spark, [content for _, content in files]) == [
        records for records, _ in files
    ]


def test_csv_text_parses_long_field_without_truncation(spark):
    message = 'line, with "quotes"\n' * 50_000
    assert split_csv_files(spark, ['1,"' + message.replace('"', '""') + '",2']) == [
        [["1", message, "2"]]
    ]


def test_csv_text_treats_quote_in_unquoted_field_as_literal(spark):
    assert split_csv_files(spark, ['a,5" screen\nb,7" screen\n']) == [
        [["a", '5" screen'], ["b", '7" screen']]
    ]
