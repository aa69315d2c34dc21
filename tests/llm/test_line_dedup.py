"""Line dedup against a plain-Python statement of its rule."""

import hashlib
from collections import defaultdict

from ledgerflow.llm.line_dedup import deduplicate_lines

SPACE = " \t\n\x0b\f\r"
TO_LOWER = {i: i + 32 for i in range(65, 91)}


def expected(documents):
    """Kept text and counts per document, for documents with unique ids."""
    holders = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            key = line.strip(SPACE).translate(TO_LOWER)
            if len(key) >= 10:
                holders[key].add(doc_id)
    out = {}
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = [x for x in lines if min(holders.get(x.strip(SPACE).translate(TO_LOWER), {doc_id})) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_stay_in_the_smallest_document_only(spark):
    shared, wide = "A shared licence line", "Ünïcode línes count"
    documents = [
        (1, f"{shared}\nonly here, really\n{shared}"),
        (2, f"  {shared.upper()}\t\r\nshort\nshort\n\n"),
        (3, None), (4, ""), (5, "short"), (6, f"{wide}\n{'x' * 9}\n{'y' * 10}"), (7, f"{'x' * 9}\n{'y' * 10}\n{wide}"),
        (8, f"{wide.upper()}\n\xa0{wide}"), (9, "\n".join([shared] * 3000)), (12, f"{shared}\nlast line of all"), (40, "last line of all"),
    ]
    rows = spark.createDataFrame(documents, "doc_id long, text string")
    for batches, fan_out in ((1, 4), (3, 2), (6, 2)):
        got = deduplicate_lines(rows, batches, fan_out).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got} == expected(documents)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    line = "a line that several rows hold"
    rows = spark.createDataFrame(
        [(1, line, "a"), (1, line, "b"), (1, f"{line}\nx", "c"), (None, line, "d"), (None, None, "e")],
        "doc_id long, text string, n_lines string",
    ).withColumnsRenamed({"n_lines": "_order"})
    got = deduplicate_lines(rows, 2)
    assert got.columns == ["doc_id", "_order", "text", "n_lines", "n_dropped"]
    assert {r["_order"]: (r.text, r.n_dropped) for r in got.collect()} == {
        "a": (line, 0), "b": (line, 0), "c": (f"{line}\nx", 0), "d": ("", 1), "e": (None, 0),
    }


def test_no_documents(spark):
    assert deduplicate_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_job_returns_checksums(spark, tmp_path):
    from ledgerflow.llm import jobs

    rows = [(1, "some line of text\nb"), (2, "Some line of text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in jobs.line_dedup(spark, str(tmp_path)).collect()}
    assert got == {(1, 2, 0, hashlib.sha256(rows[0][1].encode()).hexdigest()), (2, 1, 1, hashlib.sha256(b"").hexdigest())}
