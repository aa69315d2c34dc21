import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import with_sale_date
from ledgerflow.functions.numbers import round2, with_lenient_number
from ledgerflow.functions.text import normalize_product, repair_thousands

DATES = [
    ("2024-03-04 10:00:00", dt.date(2024, 3, 4)),
    ("2024-03-04T10:00:00", dt.date(2024, 3, 4)),
    ("2024/02/29 12:00", dt.date(2024, 2, 29)),
    ("03/04/2024 08:15 PM", dt.date(2024, 3, 4)),
    ("03/04/2024 08:15 pm", dt.date(2024, 3, 4)),
    ("15/03/2024", dt.date(2024, 3, 15)),
    ("15-03-2024 09:00", dt.date(2024, 3, 15)),
    ("03-04-24", dt.date(2024, 3, 4)),
    ("15-03-24", dt.date(2024, 3, 15)),
    ("4 mar 2024", dt.date(2024, 3, 4)),
    ("4 MAR 2024", dt.date(2024, 3, 4)),
    ("  4 mar 2024 ", dt.date(2024, 3, 4)),
    ("31-02-2024", None),
    ("2024-13-45", None),
    ("0000-00-00 00:00:00", None),
    ("not a date", None),
    ("TBD", None),
    ("??", None),
    ("03/04/24", None),
    ("2024-03-04 25:00", None),
    ("", None),
    (None, None),
]


def test_mixed_dates(spark):
    df = spark.createDataFrame(DATES, "raw string, want date")
    for r in with_sale_date(df, "raw", "got").collect():
        assert r["got"] == r["want"], r["raw"]


def test_day_first_feed_prefers_day_first(spark):
    df = spark.createDataFrame([("03-04-2024",), ("15-03-2024",)], "raw string")
    got = [r["d"] for r in with_sale_date(df, "raw", "d", day_first=True).collect()]
    assert got == [dt.date(2024, 4, 3), dt.date(2024, 3, 15)]


def test_reading_a_date_extracts_nothing_by_regular_expression(spark):
    texts = spark.range(3).select(F.concat("id", F.lit("/3/2024 10:15")).alias("raw"))
    plan = with_sale_date(texts, "raw", "d")._jdf.queryExecution().executedPlan().toString()
    assert "make_date" in plan and "regexp_extract" not in plan


@pytest.mark.parametrize("raw,want", [
    ("40", 40.0), (" 5.00 ", 5.0), ("1,250", 1250.0), ("1,250,000", 1250000.0), ("1,299.00", 1299.0),
    ("-12", -12.0), ("0", 0.0), ("1e3", 1000.0), (".5", 0.5),
    ("$5", None), ("5d", None), ("NaN", None), ("nan", None), ("inf", None), ("N/A", None),
    ("12..5", None), ("two", None), ("", None), (None, None), ("1e400", None), ("12,50", None),
])
def test_lenient_number(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert with_lenient_number(df, "raw", "v").first()["v"] == want


def test_normalize_product(spark):
    raw = [" DESK LAMP ", "desk lamp\t", "Desk Lamp ", "web cam", "webcam", None, "", "NA", "None", "   "]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r["p"] for r in df.select(normalize_product(F.col("raw")).alias("p")).collect()]
    assert got == ["desk lamp", "desk lamp", "desk lamp", "web cam", "webcam", "nan", "nan", "nan", "nan", ""]


@pytest.mark.parametrize("line,want", [
    ("1,299,2", "1299,2"), ("1,250,000", "1250000"), ("12,50", "12,50"), ("1,2999", "1,2999"),
    ("M1,Chair,1,250,2,03/04/2024 08:15 PM,u1", "M1,Chair,1250,2,03/04/2024 08:15 PM,u1"),
    ("id,item,cost", "id,item,cost"), ("", ""),
])
def test_repair_thousands(spark, line, want):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(repair_thousands(F.col("line")).alias("x")).first()["x"] == want


def test_round2_is_half_even_after_scaling(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (-0.001,), (98.3979,), (None,)], "x double")
    got = [r["r"] for r in df.select(round2(F.col("x")).alias("r")).collect()]
    assert got == [0.12, 1.01, 0.0, 98.4, None]
    assert str(got[2]) == "0.0"


def test_day_text_round_trip(spark):
    from ledgerflow.functions.dates import format_day, parse_day_text
    df = spark.createDataFrame([(dt.date(2024, 3, 4),), (dt.date(2023, 12, 31),), (None,)], "d date")
    out = df.select(format_day(F.col("d")).alias("t")).select("t", parse_day_text(F.col("t")).alias("back"))
    assert [tuple(r) for r in out.collect()] == [("04-03-2024", dt.date(2024, 3, 4)),
                                                  ("31-12-2023", dt.date(2023, 12, 31)), (None, None)]
    bad = spark.createDataFrame([("31-02-2024",), ("2024-03-04",), ("4-3-2024",)], "t string")
    assert [r[0] for r in bad.select(parse_day_text(F.col("t"))).collect()] == [None, None, dt.date(2024, 3, 4)]
