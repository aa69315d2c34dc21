"""Token ids against whole-text encoding, and packing against its promises."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.packing import Plan, least_squares, pack_documents, patterns
from ledgerflow.llm.tokens import Encoder, checksums, tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ENCODERS = {name: Encoder(tokenizer_file(name)) for name in FILES}


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aB's 9\n\t é\xa0 \x1c.!<|́Σ\u0085\r")), max_size=4))
def test_ids_equal_those_of_whole_texts(name, texts):
    texts += ["It's  the\n\n end.\nOf   <|endoftext|> l'été, (x) ", ""]
    ids, bounds = ENCODERS[name].encode(pa.array(texts))
    whole = ENCODERS[name].tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [x.ids for x in whole]


def test_checksums_of_id_lists():
    lists = pa.array([[1, 2], [], [49407]], pa.list_(pa.int32()))
    expected = [zlib.crc32(np.array(x, "<u4").tobytes()) for x in lists.to_pylist()]
    assert checksums(lists).to_pylist() == expected
    assert checksums(lists.slice(1)).to_pylist() == expected[1:]


def test_least_squares_finds_the_best_non_negative_fit():
    rng = np.random.default_rng(3)
    columns = rng.random((8, 5))
    assert np.allclose(least_squares(columns, columns @ [1, 0, 2, 0, 3]), [1, 0, 2, 0, 3])
    target = rng.normal(size=8)
    x, pull = least_squares(columns, target), None
    pull = columns.T @ (target - columns @ x)
    assert (x >= 0).all() and (pull < 1e-6).all() and abs(pull @ x) < 1e-6


def test_patterns_are_the_partitions_into_few_parts():
    assert sorted(patterns(6, 3)) == [(2, 2, 2), (3, 2, 1), (3, 3), (4, 1, 1), (4, 2), (5, 1), (6,)]


@pytest.mark.parametrize("n", [0, 1, 40, 3000, 60_000])
def test_plan_places_every_piece_once_and_wastes_little(n):
    rng = np.random.default_rng(n)
    lengths = np.minimum(2048, rng.lognormal(6, 1, n).astype(int) + 1)
    lengths[: n // 3] = 700
    plan = Plan(np.bincount(lengths, minlength=2049))
    number = np.array([*_numbers(lengths)], np.int64)
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 6)
    slot = slots[np.searchsorted(slots[:, 0] * 10**6 + slots[:, 1], lengths * 10**6 + number, "right") - 1] if n else slots
    _, first, after, sequence, place, copies = slot.T
    assert (first <= number).all() and (number < after).all()
    sequence, offset = sequence + (number - first) // copies, place + (number - first) % copies * lengths
    order = np.lexsort((offset, sequence))
    sequence, offset, lengths = sequence[order], offset[order], lengths[order]
    fresh = np.diff(sequence, prepend=-1) > 0
    assert (offset[fresh] == 0).all() and (offset + lengths <= 2048).all()
    assert (offset[~fresh] == (offset + lengths)[:-1][~fresh[1:]]).all() if n else True
    assert fresh.sum() == plan.sequences <= 1.01 * lengths.sum() / 2048 + 1 + (n < 100) * 4 + 0.06 * n / 3


def _numbers(lengths):
    seen = {}
    for x in lengths:
        yield seen.setdefault(x, 0)
        seen[x] += 1


def test_documents_are_whole_in_their_pieces(spark):
    rng = random.Random(5)
    texts = [None, "", "same words", "same words", *(" ".join(rng.choices(["alpha", "Beta", "x9"], k=k)) for k in (5, 40, 300))]
    documents = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 2)]
    rows = pack_documents(spark.createDataFrame(documents, "doc_id long, text string, piece int").repartition(3), tokenizer_file(FILES[0]), 64).collect()
    encode = ENCODERS[FILES[0]].tokenizer.encode
    for doc_id, text, _ in documents:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == [64 * i for i in range(len(own))] and all(r.length == len(r.ids) for r in own)
        assert sum((r.ids for r in own), []) == [*encode(text or "", add_special_tokens=False).ids, 0]
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:], strict=False):
        assert o + n <= 64 and o2 == (o + n if s == s2 else 0)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(FILES[0])).count() == 0
