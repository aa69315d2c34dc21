"""Turning channel exports into canonical order lines.

Each feed becomes a table of *annotated rows*: the raw texts for the five
canonical columns, the typed values, and why a row would be left out. From that
one narrow projection come the canonical lines, the quarantine of rejected rows
and the quality counts, so the rules live in one place. Nothing here shuffles:
ingestion is scans, projections and filters, and the union of the feeds.

Canonical schema, in order::

    order_id string, product string, price double, source string,
    quantity double, event_time date, revenue double

Rules (all feeds alike):

* a value that is null, empty or one of ``NA, N/A, NaN, nan, null, NULL, None``
  is missing;
* ``order_id`` is the text unchanged (null when missing or when the feed has no id);
* ``product`` is lower-cased without outer white space; missing gives ``'nan'``;
* ``price`` is a finite decimal number after removing outer white space and
  thousands commas; anything else drops the row (zero and negatives stay);
* ``quantity`` is read like price; missing or invalid gives 1, as does a feed
  with no quantity column;
* ``event_time`` is the sale day read by :func:`with_sale_date`; unreadable
  drops the row;
* ``revenue`` is price times quantity; repeated rows are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import sale_date_stages
from ledgerflow.functions.numbers import lenient_number_stages
from ledgerflow.functions.stages import apply_stages
from ledgerflow.functions.text import is_missing, normalize_product, present
from ledgerflow.operators.harmonize import MissingHeaderError, column_headers, resolve_headers, text_headers
from ledgerflow.sources.csv_lines import is_blank, parse_lines
from ledgerflow.sources.tables import CANONICAL_FIELDS, Feed, load_aliases, load_feeds, read_feed

CANONICAL_COLUMNS = ("order_id", "product", "price", "source", "quantity", "event_time", "revenue")
CANONICAL_SCHEMA = ("order_id string, product string, price double, source string, "
                    "quantity double, event_time date, revenue double")

REJECT_TOO_MANY_FIELDS = "too_many_fields"
REJECT_BAD_PRICE = "bad_price"
REJECT_BAD_DATE = "bad_date"

_RAW = ("raw_order_id", "raw_product", "raw_price", "raw_quantity", "raw_date")


@dataclass
class FeedRows:
    """One feed: its header mapping, the raw texts it gives and the annotated rows made of them."""

    feed: Feed
    headers: list[str]
    mapping: dict[str, str | None]
    rows: DataFrame
    raw: DataFrame


def _pick(mapping: Mapping[str, str | None], field: str, getter) -> Column:
    header = mapping[field]
    return getter(header) if header is not None else F.lit(None).cast("string")


def columnar_rows(df: DataFrame, feed: Feed, mapping: Mapping[str, str | None],
                  extra: Mapping[str, str] | None = None) -> DataFrame:
    """Raw texts of a column-per-field export, with delivery columns and ``extra`` ones (new name: header)."""
    def get(h: str) -> Column:
        return F.col(f"`{h}`")

    return df.select(
        F.lit(feed.source).alias("source"),
        F.col("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("received_at"),
        F.lit(None).cast("string").alias("line"),
        F.lit(False).alias("blank"),
        F.lit(False).alias("too_many_fields"),
        *[_pick(mapping, f, get).alias(r) for f, r in
          zip(("order_id", "product", "price", "quantity", "event_time"), _RAW)],
        *[get(header).alias(name) for name, header in (extra or {}).items()],
    )


def line_rows(lines: DataFrame, feed: Feed, headers: Sequence[str], mapping: Mapping[str, str | None],
              extra: Mapping[str, str] | None = None) -> DataFrame:
    """Raw texts of a raw-CSV-line export: header lines skipped, fields split and repaired.

    Every file's line 1 must carry the same header fields: a file with another
    layout cannot be mapped with this projection, so it fails the job.
    """
    parsed = parse_lines(lines.withColumn("blank", is_blank(F.col("line"))), n_fields=len(headers))
    other_layout = F.raise_error(F.concat(F.lit(f"feed '{feed.source}': file "), F.col("file_name"),
                                          F.lit(" has a different header line")))
    expected = F.array(*[F.lit(h) for h in headers])
    same_header = F.when(F.col("fields") == expected, F.lit(False)).otherwise(other_layout.cast("boolean"))
    is_header = F.coalesce(F.col("line_no") == 1, F.lit(False))
    parsed = parsed.where(~is_header | same_header)
    index = {h: i for i, h in reversed(list(enumerate(headers)))}

    def get(h: str) -> Column:
        return F.get(F.col("fields"), index[h])

    return parsed.select(
        F.lit(feed.source).alias("source"),
        F.col("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("received_at"),
        F.col("line"),
        F.col("blank"),
        (~F.col("blank") & F.col("too_many_fields")).alias("too_many_fields"),
        *[_pick(mapping, f, get).alias(r) for f, r in
          zip(("order_id", "product", "price", "quantity", "event_time"), _RAW)],
        *[get(header).alias(name) for name, header in (extra or {}).items()],
    )


def _no_rows(lines: DataFrame, feed: Feed, extra: Mapping[str, str] | None = None) -> DataFrame:
    """An empty frame of raw texts for a raw-line feed without any file."""
    return lines.where(F.lit(False)).select(
        F.lit(feed.source).alias("source"), F.col("file_name"), F.col("line_no").cast("bigint").alias("line_no"),
        F.col("received_at"), F.col("line"), F.lit(False).alias("blank"), F.lit(False).alias("too_many_fields"),
        *[F.lit(None).cast("string").alias(r) for r in (*_RAW, *(extra or ()))])


def annotate(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Add typed canonical values and the reason a row is left out (null when kept).

    The typed values leave through a one-row ``inline`` generator. Catalyst pushes
    a filter through a projection by copying the projected expressions into it,
    so without that step every later filter on ``reason`` would parse numbers and
    dates a second time inside one oversized generated method; a generator keeps
    such filters above it, and parsing runs once per row.
    """
    typed = apply_stages(raw, lenient_number_stages("raw_price", "price"),
                         lenient_number_stages("raw_quantity", "_qty"),
                         sale_date_stages("raw_date", "event_time", day_first))
    quantity = F.coalesce(F.col("_qty"), F.lit(1.0))
    values = F.struct(
        present(F.col("raw_order_id")).alias("order_id"),
        normalize_product(F.col("raw_product")).alias("product"),
        F.col("price"),
        F.col("_qty").isNull().alias("quantity_defaulted"),
        quantity.alias("quantity"),
        F.col("event_time"),
        (F.col("price") * quantity).alias("revenue"),
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(F.col("too_many_fields"), F.lit(REJECT_TOO_MANY_FIELDS))
        .when(F.col("price").isNull(), F.lit(REJECT_BAD_PRICE))
        .when(F.col("event_time").isNull(), F.lit(REJECT_BAD_DATE)).alias("reason"),
    )
    return typed.select(*raw.columns, F.inline(F.array(values)))


def feed_rows(spark: SparkSession, tables_dir: str, feed: Feed,
              aliases: Mapping[str, str]) -> FeedRows:
    """Read one feed with an all-text schema and annotate every row."""
    df = read_feed(spark, tables_dir, feed)
    return feed_rows_from(df, feed, aliases)


def feed_rows_from(df: DataFrame, feed: Feed, aliases: Mapping[str, str],
                   headers: Sequence[str] | None = None, extra: Mapping[str, str] | None = None) -> FeedRows:
    """Annotate an export already loaded as a DataFrame (batch or streaming).

    ``headers`` gives a raw-line feed's header fields when they cannot be read
    from the data (a stream); by default they come from line 1 of its files.
    ``extra`` names further columns to keep as text, with the header of each.
    """
    if feed.raw_text:
        hdrs = list(headers) if headers is not None else text_headers(df)
        if not hdrs:
            if headers is None and not df.isEmpty():
                raise MissingHeaderError(f"feed '{feed.source}' has lines but no header line")
            # No file has arrived yet, so there is no header to map: no rows.
            raw = _no_rows(df, feed, extra)
            return FeedRows(feed, [], {c: None for c in CANONICAL_FIELDS}, annotate(raw), raw)
        mapping = resolve_headers(hdrs, aliases, feed.source)
        raw = line_rows(df, feed, hdrs, mapping, extra)
    else:
        hdrs = column_headers(df)
        mapping = resolve_headers(hdrs, aliases, feed.source)
        raw = columnar_rows(df, feed, mapping, extra)
    return FeedRows(feed, hdrs, mapping, annotate(raw, feed.day_first), raw)


def all_feed_rows(spark: SparkSession, tables_dir: str) -> list[FeedRows]:
    """Annotated rows of every channel of the registry."""
    aliases = load_aliases(spark, tables_dir)
    return [feed_rows(spark, tables_dir, f, aliases) for f in load_feeds(spark, tables_dir)]


def kept(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("blank") & F.col("reason").isNull())


def canonical_lines(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The canonical order lines of annotated rows (optionally with delivery columns)."""
    return kept(rows).select(*CANONICAL_COLUMNS, *extra)


def union_lines(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name: repeated rows and equal ids across channels all stay."""
    return reduce(DataFrame.unionByName, parts)


def unified_lines(feeds: Sequence[FeedRows], extra: Sequence[str] = ()) -> DataFrame:
    return union_lines([canonical_lines(f.rows, extra) for f in feeds])


REPORT_COLUMNS = ("source", "file_name", "line_no", "reason", "raw_price", "raw_date")
# The quarantine also keeps the text of raw lines, so that no dropped sale is lost.
REJECT_COLUMNS = (*REPORT_COLUMNS, "line")


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows ingestion leaves out, with the reason, for the quarantine table."""
    return ledger_rows(rows.where(F.col("reason").isNotNull())).select(*REJECT_COLUMNS)


def ledger_rows(rows: DataFrame) -> DataFrame:
    """Non-blank annotated rows with both the canonical values and the quarantine columns.

    ``reason`` is null on canonical lines, and the quarantine columns are null on them.
    """
    rejected = F.col("reason").isNotNull()
    readable = rejected & (F.col("reason") != REJECT_TOO_MANY_FIELDS)
    return (rows.where(~F.col("blank"))
            .select(*CANONICAL_COLUMNS, "file_name", "received_at", "line_no", "reason",
                    F.when(readable, present(F.col("raw_price"))).alias("raw_price"),
                    F.when(readable, present(F.col("raw_date"))).alias("raw_date"),
                    F.when(rejected, F.col("line")).alias("line")))


def quality_counts(rows: DataFrame, source: str) -> DataFrame:
    """One row of ingestion counts for a feed (a global aggregate, so always one row)."""
    read = ~F.col("blank")
    keep = read & F.col("reason").isNull()

    def n(cond: Column) -> Column:
        return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")

    return rows.agg(
        n(read).alias("rows_read"),
        n(F.col("blank")).alias("blank_lines"),
        n(F.col("reason") == REJECT_TOO_MANY_FIELDS).alias("rejected_lines"),
        n(F.col("reason") == REJECT_BAD_PRICE).alias("bad_price"),
        n(F.col("reason") == REJECT_BAD_DATE).alias("bad_date"),
        n(keep).alias("rows_kept"),
        n(keep & F.col("quantity_defaulted")).alias("default_quantity"),
        n(keep & (F.col("product") == "nan")).alias("nan_products"),
    ).select(F.lit(source).alias("source"), "*")


def raw_texts(raw: DataFrame, column: str) -> DataFrame:
    """Distinct texts of one raw column (null included) over a feed's accepted rows, per source."""
    return raw.where(~F.col("blank") & ~F.col("too_many_fields")).select("source", column).distinct()


__all__ = [
    "CANONICAL_COLUMNS", "CANONICAL_SCHEMA", "FeedRows", "all_feed_rows", "annotate",
    "canonical_lines", "feed_rows", "feed_rows_from", "is_missing", "kept", "quality_counts",
    "raw_texts", "rejected_rows", "union_lines", "unified_lines",
]
