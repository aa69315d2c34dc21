"""Header harmonisation: which column of a feed supplies each canonical column.

Channels name their columns differently (``unit_price``, ``cost``, ``Price``).
A header matches an alias when they are equal after lower-casing and removing
outer white space. When several headers match one canonical column the leftmost
header wins, whatever the order of the aliases. Only a header list reaches the
driver, never data rows.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import CANONICAL_FIELDS, DELIVERY_COLUMNS, REQUIRED_FIELDS


class MissingColumnError(ValueError):
    """A feed has no header for a column that every order line needs."""


class MissingHeaderError(ValueError):
    """A raw-line feed holds lines but no header line to read them by."""


def resolve_headers(headers: Sequence[str], aliases: Mapping[str, str],
                    source: str = "feed") -> dict[str, str | None]:
    """Map each canonical column to the feed header that supplies it (or None)."""
    found: dict[str, str | None] = {c: None for c in CANONICAL_FIELDS}
    for h in headers:
        canonical = aliases.get(h.strip().lower())
        if canonical in found and found[canonical] is None:
            found[canonical] = h
    missing = [c for c in REQUIRED_FIELDS if found[c] is None]
    if missing:
        raise MissingColumnError(
            f"feed '{source}' has no column for {', '.join(missing)}; headers are {list(headers)}")
    return found


def column_headers(df: DataFrame) -> list[str]:
    """Data headers of a columnar export (delivery columns excluded)."""
    return [c for c in df.columns if c not in DELIVERY_COLUMNS]


def header_line(lines: DataFrame) -> str | None:
    """The text of one header line (line 1 of some file) of a raw-line export.

    ``limit(1)`` lets Spark stop at the first match instead of scanning every
    file; that all files share this header is checked during ingestion itself.
    """
    first = lines.where(F.col("line_no") == 1).select("line").limit(1).collect()
    return first[0][0] if first else None


def text_headers(lines: DataFrame) -> list[str]:
    """Header fields of a raw-line export (from :func:`header_line`), empty if it has none."""
    line = header_line(lines)
    return next(csv.reader([line])) if line is not None else []


def header_report(spark: SparkSession, feeds_headers: Mapping[str, Sequence[str]],
                  aliases: Mapping[str, str]) -> DataFrame:
    """One row per source and canonical column with the header that supplies it."""
    rows = []
    for source, headers in sorted(feeds_headers.items()):
        mapping = resolve_headers(headers, aliases, source)
        rows.extend((source, c, mapping[c]) for c in CANONICAL_FIELDS)
    return spark.createDataFrame(rows, "source string, canonical string, header string")
