"""The whole pipeline on made-up documents: what must go goes, and clean documents stay."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(6)
    words = {lang: [f"{lang}{i}x".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(300)] for lang in ("ka", "zu")}
    text = lambda lang, n=60: " ".join(rng.choices(words[lang], k=n))
    benchmark = text("ka", 25)
    documents = [(i, text(lang), lang) for i, lang in enumerate(["ka", "zu"] * 15)]
    line = text("zu", 12)
    documents += [(100, f"{line}\n{text('zu')}", "zu"), (101, f"{text('zu')}\n{line}", "zu")]
    documents += [(200, documents[3][1] + " once more", "zu"), (201, documents[3][1].upper(), "zu")]
    documents += [(300, f"{text('ka')} {benchmark} {text('ka')}", "ka"), (400, "12345 !", None), (401, None, "ka")]
    rows = [(i, t, lang, "s", len(t or "")) for i, t, lang in documents]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == before.columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(30), 100, 101}
    assert line not in kept[101].text and kept[101].n_chars == len(kept[101].text) and line in kept[100].text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept)


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "Paris"), (2, "true or false"), (3, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "She lives in Paris."), (2, "Is it true or false?"), (3, f"zero {passage} eleven"), (4, None), (5, "Paris " * 12)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()} == {1, 2, 4, 5}


def test_repeated_rows_stay_once(spark, tmp_path):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (None, "h i j k l m n"), (None, "h i j k l m n"), (None, "o p q r s t u"), (2, "v w x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()), key=str) == sorted({*rows}, key=str)


def test_copies_with_blank_lines_leave_nothing(spark, tmp_path):
    text = "the first paragraph of a text\n\nthe second paragraph of it\n\n\tand the last one"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_documents_without_labels_and_empty_tables_pass(spark, tmp_path):
    spark.createDataFrame([(1, "a benchmark item of more than ten words that no document holds at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Some text.", None), (2, "Another one.", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 2}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
