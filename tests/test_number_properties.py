"""Lenient numbers and thousands repair against a plain-Python statement of the rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import with_lenient_number
from ledgerflow.functions.text import MISSING_TOKENS, WHITE_SPACE, repair_thousands

_DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def python_repair(text: str) -> str:
    return re.sub(r"(?<=\d),(?=\d{3}\b)", "", text)


def python_number(raw):
    if raw is None or raw in MISSING_TOKENS:
        return None
    text = python_repair(raw.strip(WHITE_SPACE))
    if not _DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


texts = st.lists(st.text(alphabet="0123456789,.-+eE $a \t", max_size=12), min_size=1, max_size=300)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_numbers_match_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "raw string")
    got = with_lenient_number(df, "raw", "n").withColumn("r", repair_thousands(F.col("raw")))
    for row in got.collect():
        assert row["r"] == python_repair(row["raw"]), row["raw"]
        want = python_number(row["raw"])
        assert (row["n"] is None and want is None) or math.isclose(row["n"], want, rel_tol=1e-15), row["raw"]
