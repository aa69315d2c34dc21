"""Round trip of token ids through ORC files."""

from ledgerflow.llm.token_files import read_documents, read_token_files, write_token_files
from ledgerflow.llm.tokens import Encoder, tokenizer_file


def test_ids_come_back_in_order_of_documents(spark, tmp_path):
    content = tokenizer_file("byte_bpe_50k.json")
    encode = Encoder(content).tokenizer.encode
    texts = {7: "A text\n\n with  spaces ", 3: None, -2: "", 12: "again " * 900, 5: "A text\n\n with  spaces "}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, part string")
    write_token_files(rows.repartition(3), content, f"{tmp_path}/a", end_id=2)
    got = {r.doc_id: r for r in read_token_files(spark, f"{tmp_path}/a").collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert got[doc_id].ids == ids and (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)
    assert [r.doc_id for r in read_documents(spark, f"{tmp_path}/a", [5, 6]).collect()] == [5]


def test_repeated_missing_and_no_ids(spark, tmp_path):
    content = tokenizer_file("byte_bpe_50k.json")
    rows = spark.createDataFrame([(1, "b"), (None, "c"), (1, "b"), (1, "a a")], "doc_id long, text string")
    write_token_files(rows, content, f"{tmp_path}/a", end_id=2)
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(spark, f"{tmp_path}/a").collect())
    assert got == [(0, None, 2), (2, 1, 3), (5, 1, 2), (7, 1, 2)]
    write_token_files(rows.limit(0), content, f"{tmp_path}/b", end_id=2)
    assert read_token_files(spark, f"{tmp_path}/b").count() == 0
