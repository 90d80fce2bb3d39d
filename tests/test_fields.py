"""Tests for parsing individual fields. The malformed inputs are synthetic."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.samples import make_df
from tillroll.functions import dates, fields
from tillroll.session import session_settings

CASES = {
    fields.read_quantity: {
        "6": 6,
        " -6\t": -6,
        "+4.6": 4,
        "4.": 4,
        "0000000000007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                "2147483648",
                ".5",
                "1e2",
                "1,200",
                "\xa06",
                "6\0",
                "\N{ARABIC-INDIC DIGIT SIX}",
                "",
                None,
            ]
        ),
    },
    fields.read_price: {
        "2.55": Decimal("2.55"),
        " .85\n": Decimal("0.85"),
        "1.5e1": Decimal(15),
        "0.00005": Decimal("0.0001"),
        "1e-999999999": Decimal(0),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        **dict.fromkeys(
            [
                "99999999999999.99995",
                "1e999999999",
                "NaN",
                "Infinity",
                "3,45",
                "1d",
                ".",
                None,
            ]
        ),
    },
    fields.read_invoice_date: {
        "3/7/2025 9:05": datetime(2025, 3, 7, 9, 5),
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        # Dates in a DST gap or the Julian-Gregorian cutover must not be shifted.
        "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "10/10/1582 0:00": datetime(1582, 10, 10),
        **dict.fromkeys(
            [
                "2/29/2025 9:05",
                "13/1/2025 9:05",
                "3/7/2025 24:00",
                "3/7/2025 9:5",
                "1/1/0000 0:00",
            ]
        ),
        **dict.fromkeys(
            [
                "3/7/25 9:05",
                " 3/7/2025 9:05",
                "3/7/2025 9:05\n",
                "3/7/2025 9:05:00",
                "",
                None,
            ]
        ),
    },
    fields.tidy_description: {
        "  café d'or, tête_1-x ": "CAF DOR TTE_1X",
        "\ta!\n": "\tA\n",
        "?": "",
        None: None,
    },
    fields.tidy_customer: {
        " 17 ": "17",
        "\t": "\t",
        "  ": "Unknown",
        "": "Unknown",
        None: "Unknown",
    },
    fields.strip_white_space: {
        "\xa0\t a b\N{IDEOGRAPHIC SPACE}\r\n": "a b",
        "\N{EM SPACE}": "",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
    },
}


def parse_all(spark, reader, texts) -> dict:
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    return dict(df.select("text", reader("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_edge_cases(spark, reader, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_all(spark, reader, CASES[reader]) == CASES[reader]


def test_numeric_parsing_matches_python_reference(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0155999..+-eE \t,", k=rng.randint(1, 9)))
        for _ in range(20_000)
    }

    def parse_quantity(text):
        match = re.fullmatch(r"([+-]?\d+)(\.\d*)?", text.strip())
        return int(match[1]) if match else None

    def parse_price(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()):
            return None
        number = Decimal(text.strip())
        return (
            number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if number.copy_abs() < 10**14
            else None
        )

    assert parse_all(spark, fields.read_quantity, texts) == {
        text: parse_quantity(text) for text in texts
    }
    assert parse_all(spark, fields.read_price, texts) == {
        text: parse_price(text) for text in texts
    }


def test_timestamp_ntz_round_trip_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    df = make_df(
        spark, "moment TIMESTAMP_NTZ", [(timestamp,) for timestamp in timestamps]
    )
    instants_df = df.withColumn(
        "instant", F.timestamp_micros(dates.epoch_micros("moment"))
    )
    actual = instants_df.select(
        dates.to_utc_ntz("instant"), F.unix_micros("instant")
    ).collect()
    assert [timestamp for timestamp, _ in actual] == timestamps
    assert actual[1][1] == 1_741_487_400_000_001
