"""Lenient number parsing and rounding as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.stages import apply_stages
from ledgerflow.functions.text import is_missing, repair_thousands, strip_outer_space

# A finite decimal literal: optional sign, digits with an optional point (or a
# leading point), optional exponent. Rejects '$5', '5d', 'NaN', 'inf', '12..5', '0x1p3'.
_DECIMAL_LITERAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def round2(c: Column) -> Column:
    """Round to 2 decimals the way pandas does: scale by 100, round half to even, unscale.

    Adding 0.0 turns a negative zero into a plain zero.
    """
    return F.rint(c * 100.0) / 100.0 + F.lit(0.0)


def lenient_number_stages(source_col: str, out_col: str) -> list[list[Column]]:
    """Parse an exported number in projection stages: outer space and thousands commas removed, else null.

    ``try_cast`` alone would accept 'NaN', 'inf' and '5d', and one NaN would poison
    every later sum, so the text must first look like a finite decimal literal.
    Values that overflow to infinity are rejected too.

    Each stage only refers to columns of earlier stages, so every regular
    expression runs once per row and the generated code stays compact. Helper
    columns start with ``__`` and are dropped by :func:`apply_stages`.
    """
    src, text, value = F.col(source_col), f"__num_{out_col}_text", f"__num_{out_col}_value"
    return [
        [F.when(~is_missing(src), repair_thousands(strip_outer_space(src))).alias(text)],
        [F.when(F.col(text).rlike(_DECIMAL_LITERAL), F.col(text).try_cast("double")).alias(value)],
        [F.when(F.abs(F.col(value)) < F.lit(float("inf")), F.col(value)).alias(out_col)],
    ]


def with_lenient_number(df: DataFrame, source_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the number read from ``source_col``."""
    return apply_stages(df, lenient_number_stages(source_col, out_col))
