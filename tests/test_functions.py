"""Table-driven edge case tests for column expressions. The mojibake inputs are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, transform

from shelflake.functions import csv_text, dates, numbers, specs, stars, text
from tests.support.compare import collect_rows, settings
from tests.support.tables import INT, TEXT, TIME, make_df

NAN = pytest.approx(math.nan, nan_ok=True)

CASES = {
    numbers.review_count: {
        "1,332": 1332,
        " 12 ": 12,
        "12.9": 12,
        ".9": 0,
        "-5.5": -5,
        "16,777,217": 16_777_217,
        "2147483648": None,
        "(12)": None,
        "12 ratings": None,
        "१२": None,
        "": None,
    },
    numbers.bought_count: {
        "300+ bought": 300,
        "2K+ bought": 2000,
        "2.5K+": 2500,
        "2.01K": 2010,
        "1.2349K": 1234,
        "3 left, 2K sold": 2000,
        "1k+": 1,
        "9999999K": None,
        "Just launched": None,
    },
    numbers.rating_value: {
        "4.1 out of 5 stars": 4.1,
        "4.25": 4.3,
        "4.35": 4.4,
        "4.2499999999999999999": 4.2,
        "3,7 out of 5": 3.0,
        "Approx. 4": 4.0,
        "none": None,
    },
    numbers.money: {
        "1,03,490": 103490.0,
        "₹999": 999.0,
        "999.": 999.0,
        "Rs. 5": 0.5,
        "M.R.P.: ₹999": None,
        "9" * 50: None,
        "See options": None,
        "": None,
    },
    numbers.legacy_money: {
        "â‚¹1,299": 1299.0,
        "₹ 9.50 ": 9.5,
        "Rs. 5": None,
        "1e3": None,
    },
    numbers.legacy_rating: {
        "4.25 stars": 4.25,
        "Approx. 4": None,
        "1.2.3": None,
        "null": None,
    },
    numbers.legacy_bought_count: {
        "1k+": 1000,
        " 2.5K": 2500,
        "7.9 sold": 7,
        "Only 3": 0,
        None: 0,
    },
    dates.is_run_timestamp: {
        "2024-02-29 23:59:59": True,
        "2025-02-29 10:00:00": False,
        "2025-01-06 24:00:00": False,
        "2025-01-06T10:00:00": False,
        "2025-1-6 10:00:00": False,
        "2025-01-06 10:00:00\n": False,
        None: False,
    },
    dates.run_file_name: {"2025-01-06 18:15:00": "20250106_181500.csv"},
    text.short_name: {
        "a b c d e f": "a b c d e",
        "a b  c d e f": "a b  c d",
        "a": "a",
        "": "",
    },
    text.without_marker: {"null": None, "NULL": "NULL", " null": " null", "": ""},
    text.repair_rupee: {"â‚¹5 â‚¹6": "₹5 ₹6", "₹5": "₹5"},
    text.words: {"Größe-M, GRÖßE घर 2x🔥": ["größe", "m", "घर", "2x"], "?!": []},
    text.brand: {' "Zenko® Aria': "zenko", "®": ""},
    stars.histogram_shares: {
        "{5: '100%', 4: '0%', 3: '09%', 2: '4%', 1: '6%'}": [100, 0, 9, 4, 6],
        "{'1': \"2.5%\", 5: '7', 5: 8,}": [8, None, None, None, 2.5],
        "{5: 'null', 4: None, 3: 'most', 2: '', 15: '1%'}": [
            None,
            None,
            NAN,
            NAN,
            None,
        ],
        "{5: '4: 9%'}": [NAN, None, None, None, None],
        "{}": [None] * 5,
        "{5: '53%', 4: '2": None,
        "{5: '53%' 4: '2%'}": None,
        "": None,
    },
    stars.histogram_values: {
        "{5: '20%', '4': 'null', 2: '', 1: None}": ["20%", "null", None, "", None],
        "junk": None,
    },
    specs.specifications: {
        "1.5 L, 2 l, 5000MAH": [
            {"unit": "l", "amount": 1.5},
            {"unit": "mah", "amount": 5000},
        ],
        "KT100W 1,500 W 20  cm 5 watts": [],
    },
    csv_text.header: {
        '\ufeff\r\n\na,"b,c"\r\n1,2': ["a", "b,c"],
        "\n\n": None,
        "": None,
    },
    csv_text.fields: {
        '"32"" TV, Black",\\, x ,': ['32" TV, Black', "\\", " x ", ""],
        'a"b,"never, closed': ['a"b', "never, closed"],
    },
}


def evaluate(spark, function, values, value_type=TEXT):
    rows = [{"place": index, "value": value} for index, value in enumerate(values)]
    # The shuffle prevents constant folding, so the compiled expression is tested.
    df = make_df(spark, {"place": INT, "value": value_type}, rows).repartition(1)
    results = collect_rows(df.select("place", function(col("value")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases_in_both_ansi_modes(spark, function, ansi):
    cases = {None: None, **CASES[function]}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def split_file(file_text):
    return transform(csv_text.records(file_text), csv_text.fields)


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(1)

    def make_random_field():
        return "".join(rng.choices('a ,"\n\\é🔥', k=rng.randrange(6)))

    tables = [
        [[make_random_field() for _ in range(3)] for _ in range(4)] for _ in range(200)
    ]
    file_texts = []
    for records in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        file_texts.append(buffer.getvalue())
    assert evaluate(spark, split_file, file_texts) == tables


def test_csv_parsing_handles_very_long_field(spark):
    file_text = 'x,"' + 'a""\n' * 200_000 + '"'
    assert evaluate(spark, split_file, [file_text]) == [[["x", 'a"\n' * 200_000]]]


def test_datetime_functions_ignore_session_time_zone(spark):
    dst_gap_timestamps = [datetime(2025, 3, 9, 2, 30, 0, 5)]
    expected = {
        dates.hour_start: datetime(2025, 3, 9, 2),
        dates.month_start: date(2025, 3, 1),
        dates.format_run_timestamp: "2025-03-09 02:30:00",
        dates.epoch_micros: 1_741_487_400_000_005,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for function, result in expected.items():
            assert evaluate(spark, function, dst_gap_timestamps, TIME) == [result]
