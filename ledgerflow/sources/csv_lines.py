"""Splitting raw CSV text lines into fields, with thousands-separator repair.

Some channels deliver their export as text lines rather than columns. A line
splits at commas outside double quotes (a doubled quote inside quotes stands for
one quote). Exports often write amounts such as ``1,299`` without quotes, which
splits one field in two; when a line has more fields than its header, every
thousands-separator comma is deleted and the line is split again. A line that
still has too many fields cannot be read safely and is quarantined.

Everything is a column expression (regex split, ``transform``), so the work stays
in the JVM and scales with the number of lines; there is no per-line Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import repair_thousands

# A comma followed by an even number of double quotes up to the end of the
# line, i.e. a comma outside any quoted field. Possessive quantifiers keep the
# lookahead linear.
_UNQUOTED_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'

_BLANK_LINE = r"(?U)^\s*$"


def split_fields(line: Column) -> Column:
    """Array of raw field texts of one CSV line (quotes still in place).

    Lines without a double quote, the common case, split on every comma.
    """
    return F.when(F.instr(line, '"') > 0, F.split(line, _UNQUOTED_COMMA, -1)).otherwise(F.split(line, ",", -1))


def is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(_BLANK_LINE)


def parse_lines(lines: DataFrame, n_fields: int | Column, line_col: str = "line") -> DataFrame:
    """Add ``fields`` (array of unquoted values), ``n_fields`` and ``too_many_fields``.

    The repaired text is used only when the raw line has more than ``n_fields``
    fields, so well-formed lines such as ``...,15,200,...`` keep their two fields.
    """
    raw = split_fields(F.col(line_col))
    repaired_line = F.when(F.size(raw) > n_fields, repair_thousands(F.col(line_col))).otherwise(F.col(line_col))
    out = (lines
           .withColumn("_text", repaired_line)
           .withColumn("_parts", split_fields(F.col("_text")))
           .withColumn("n_fields", F.size("_parts"))
           .withColumn("too_many_fields", F.col("n_fields") > n_fields)
           .withColumn("fields", F.transform("_parts", _field_value))
           .drop("_parts"))
    return out.withColumnRenamed("_text", "repaired_line")


_QUOTED = r'(?s)^"(.*)"$'


def _field_value(f: Column) -> Column:
    """Field value: outer quotes removed and doubled quotes undone; empty gives null."""
    inner = F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"'))
    value = F.when(f.rlike(_QUOTED), inner).otherwise(f)
    return F.when(value != "", value)
