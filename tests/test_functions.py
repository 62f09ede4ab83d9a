"""Test column functions against standard library equivalents. Malformed inputs are synthetic."""

import csv
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from navlake.functions import dates, file_names, percent, quotes, text
from navlake.sources.parquet import literal_rows
from navlake.tables import PRICE

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def batches(element_strategy):
    return st.lists(element_strategy, min_size=60, max_size=120)


def apply_to_values(spark, column_fn, inputs, data_type="string"):
    df = literal_rows(spark, {"value": data_type}, list(zip(inputs)))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, expected):
    assert (
        dict(zip(expected, apply_to_values(spark, column_fn, list(expected))))
        == expected
    )


def price_by_hand(token):
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", token)
        or abs(float(token)) > 1e7
    ):
        return None
    rounded = (
        Decimal(token).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if float(token)
        else Decimal(0)
    )
    return rounded if abs(rounded) < 10**6 else None


@few_large_examples
@given(batches(st.text("0159.+-eE", max_size=9)))
@example(
    [
        "999999.99994",
        "999999.99995",
        "-0.00005",
        "5e-5",
        "0e999",
        "1e-999999999",
        "1e999999999",
        "1." + "0" * 60,
    ]
)
@example(["NaN", "inf", "1_000", "1,000", "0x10", "1d", "1f", "٣", "1\n", " 1", ""])
def test_as_price_matches_decimal_rounding(spark, tokens):
    assert apply_to_values(spark, text.as_price, tokens) == list(
        map(price_by_hand, tokens)
    )


@few_large_examples
@given(batches(st.text('a;" \\', min_size=1, max_size=12)))
@example(['"' + 'x""' * 30_000 + '";y', '"a b" ;c'])
def test_split_quoted_matches_csv_reader(spark, lines):
    expected = [
        [field.strip() for field in next(csv.reader([line], delimiter=";"))]
        for line in lines
    ]
    assert apply_to_values(spark, text.split_quoted, lines) == expected


@few_large_examples
@given(batches(st.text('aé;" \t\xa0', max_size=8)))
def test_split_plain_strips_whitespace_from_fields(spark, lines):
    assert apply_to_values(spark, text.split_plain, lines) == [
        [field.strip() for field in line.split(";")] for line in lines
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    assert_maps(
        spark,
        text.strip,
        {"\t\xa0 a\xa0b　\x85": "a\xa0b", "​a": "​a", "  ": "", "à": "à"},
    )


def test_as_code_requires_one_to_eighteen_ascii_digits(spark):
    invalid = dict.fromkeys(["", "+1", "-1", "1.0", "1 ", "١", "9" * 19])
    assert_maps(spark, text.as_code, {"007": 7, "9" * 18: 10**18 - 1, **invalid})


def test_as_feed_date_parses_only_valid_dates(spark):
    invalid = [
        "29-Feb-2025",
        "0-Jan-2025",
        "005-Aug-2025",
        "5-Aug-25",
        "5-August-2025",
        "5-anf-2025",
        "1-Jan-0000",
    ]
    valid = {
        "5-AUG-2025": date(2025, 8, 5),
        "29-feb-2024": date(2024, 2, 29),
        "31-Dec-9999": date(9999, 12, 31),
    }
    assert_maps(spark, text.as_feed_date, valid | dict.fromkeys(invalid))


def test_as_bar_date_ignores_time_and_timezone(spark):
    valid = dict.fromkeys(
        ["2025-08-05", "2025-08-05T23:59:00-11:00", "2025-08-05 junk"], date(2025, 8, 5)
    )
    assert_maps(
        spark,
        text.as_bar_date,
        valid | dict.fromkeys(["2025-8-5", "2025-08-051", "2025-02-30", "", None]),
    )


def test_months_before_clamps_to_month_end():
    assert dates.months_before(date(2025, 3, 31), 1) == date(2025, 2, 28)
    assert dates.months_before(date(2025, 1, 15), 13) == date(2023, 12, 15)


def test_quoted_level_requires_complete_valid_payload(spark):
    def payload(price):
        return f'{{"data": [{{"lastPrice": {price}}}, 3]}}'

    valid = {
        payload(12.5): 12.5,
        payload('" -1.25e1 "'): -12.5,
        '{"a": 1, "a": 2,\n"data": [{"lastPrice": 7}]}': 7,
    }
    invalid = [
        payload(price)
        for price in (
            "NaN",
            "1e999",
            '"1,000"',
            '"NaN"',
            "[1]",
            "true",
            "null",
            "01",
            '"1d"',
        )
    ]
    invalid += [
        payload(1)[:-1],
        payload(1) + " x",
        payload(1) + "]",
        payload(1).replace('"', "'"),
        f"[{payload(1)}]",
    ]
    invalid += [
        '{"data": [{"detail": {"lastPrice": 1}}]}',
        '{"Data": [{"lastPrice": 1}]}',
        '{"data": []}',
        "",
        None,
    ]
    assert_maps(spark, quotes.quoted_level, valid | dict.fromkeys(invalid))


def test_archive_amc_code_is_parsed_from_file_name(spark):
    invalid = dict.fromkeys(
        ["mf_x.txt", "mf_7x.txt", "MF_7.txt", "mf_7.txt.bak", "mf__7.txt", "old_7.txt"]
    )
    assert_maps(
        spark,
        file_names.archive_amc_code,
        {"mf_7.txt": 7, "mf_07_2.txt": 7, "mf_7.old.txt": 7, **invalid},
    )


def test_download_time_round_trips_through_folder_name(spark):
    def round_trip(timestamp):
        return file_names.download_time(
            concat(lit("/in/"), file_names.download_folder(timestamp), lit("/a.txt"))
        )

    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 8, 20, 23, 59, 59, 120),
        datetime(2025, 1, 1, 0, 0, 0, 500000),
    ]
    assert apply_to_values(spark, round_trip, timestamps, "timestamp_ntz") == timestamps


ticks = st.one_of(
    st.integers(-(10**10) + 1, 10**10 - 1),
    st.integers(-200, 200),
    st.sampled_from([128, 2_000_000]),
)


@few_large_examples
@given(batches(st.tuples(ticks, ticks)))
@example(
    [
        (2_000_001, 2_000_000),
        (1_999_999, 2_000_000),
        (-2_000_001, -2_000_000),
        (10**10 - 1, 3),
        (5, 0),
    ]
)
def test_percent_changes_round_half_away_from_zero_exactly(spark, tick_pairs):
    prices = [
        (Decimal(price).scaleb(-4), Decimal(base).scaleb(-4))
        for price, base in tick_pairs
    ]
    df = literal_rows(spark, {"price": PRICE, "base": PRICE}, prices)
    change = percent.rounded_tick_change_pct(
        percent.to_ticks(col("price")), percent.to_ticks(col("base"))
    )
    actual = [row[0] for row in df.select(change).collect()]
    with localcontext() as ctx:
        ctx.prec = 60
        expected = [
            ((a / b - 1) * 100).quantize(Decimal("1e-4"), ROUND_HALF_UP) if b else None
            for a, b in prices
        ]
    assert actual == [change and float(change) for change in expected]
