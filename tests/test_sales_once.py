"""A stream that passes each sale on once, over restarts; all rows are made up for the test."""

import os
import tempfile
from datetime import date

from ledgerflow.operators.ingest import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from ledgerflow.streaming import orders as ST

from .conftest import rows


def test_repeated_lines_pass_once_over_restarts(spark):
    root = tempfile.mkdtemp()

    def sale(order, product="lamp", quantity=1.0, source="store"):
        line = {"order_id": order, "product": product, "price": 4.0, "source": source, "quantity": quantity,
                "event_time": date(2024, 1, 5), "revenue": 4.0 * quantity}
        return tuple(line[c] for c in CANONICAL_COLUMNS)

    def run(*lines):
        spark.createDataFrame(lines, CANONICAL_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "landing"))
        stream = spark.readStream.schema(CANONICAL_SCHEMA).parquet(os.path.join(root, "landing"))
        ST.start_sales_once(stream, f"{root}/sales", f"{root}/checkpoint").awaitTermination()
        return sorted(rows(ST.read_ingested(spark, f"{root}/sales"), *CANONICAL_COLUMNS), key=str)

    first = [sale("1"), sale("1", "desk"), sale(None), sale(None)]
    assert run(*first, sale("1")) == sorted(first, key=str)
    new = [sale("1", quantity=2.0), sale("1", source="market"), sale("2"), sale(None)]
    assert run(sale("1"), sale("1", "desk"), *new) == sorted(first + new, key=str)


def test_remembered_lines_are_kept_on_disk(spark):
    root = tempfile.mkdtemp()
    spark.createDataFrame([], CANONICAL_SCHEMA).write.parquet(f"{root}/landing")
    spark.createDataFrame([("1", "lamp", 4.0, "store", 1.0, date(2024, 1, 5), 4.0)], CANONICAL_SCHEMA).write.mode("append").parquet(f"{root}/landing")
    stream = spark.readStream.schema(CANONICAL_SCHEMA).parquet(f"{root}/landing")
    ST.start_sales_once(stream, f"{root}/sales", f"{root}/checkpoint").awaitTermination()
    with open(f"{root}/checkpoint/offsets/0", encoding="utf-8") as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(ST.STATE_STORE, None) is None
