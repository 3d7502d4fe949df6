import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_day_first_timestamp, parse_decimal_comma

AMOUNTS = [
    ("2,75", 2.75, 2.75),
    (" 2,75 ", 2.75, 2.75),
    ("-0,5", -0.5, -0.5),
    (",5", 0.5, 0.5),
    ("1e3", 1000.0, None),
    ("1.234", 1.234, 1234.0),
    ("1.234,56", None, 1234.56),
    ("", None, None),
    ("R$ 3,00", None, None),
    ("1,2,3", None, None),
    ("NaN", None, None),
    ("Infinity", None, None),
    ("1d", None, None),
    (None, None, None),
]


def test_decimal_comma_cases(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "t string")
    got = df.select(
        parse_decimal_comma("t").alias("plain"), parse_decimal_comma("t", thousands=".").alias("grouped")
    ).collect()
    for (text, plain, grouped), row in zip(AMOUNTS, got):
        assert row["plain"] == pytest.approx(plain) if plain is not None else row["plain"] is None, text
        assert row["grouped"] == pytest.approx(grouped) if grouped is not None else row["grouped"] is None, text


@pytest.mark.parametrize(
    "text,expected",
    [
        ("09/02/2023 07:05:01", dt.datetime(2023, 2, 9, 7, 5, 1)),
        ("31/02/2023 07:05:01", None),
        ("09/02/2023", None),
        ("2023-02-09 07:05:01", None),
        ("", None),
        ("09/02/2023 07:05:01-03:00", None),
        ("9/2/2023 07:05:01", None),
        ("09/02/2023 24:00:00", None),
        (" 09/02/2023 07:05:01", None),
        (None, None),
    ],
)
def test_day_first_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_day_first_timestamp("t").alias("ts")).first()["ts"]
    assert got == expected


def test_parsing_survives_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        row = spark.createDataFrame([("abc", "31/02/2023 07:05:01")], "a string, d string").select(
            parse_decimal_comma("a").alias("a"), parse_day_first_timestamp("d").alias("d")
        ).first()
        assert row["a"] is None and row["d"] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
