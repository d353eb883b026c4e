"""SentencePiece coding and packing against the libraries themselves."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from glasswing.llm import jobs, packing, pieces
from tests.llm.tables import documents, odd_texts

SPACED = [" a", "a ", "a  b", "  ", "▁x y▁ z", "a\n b\t c", "\x00a", "<s> x</s>"]


def test_sentencepiece_ids_and_texts_equal_the_library(spark):
    model = jobs.tokenizer_file(jobs.PIECE_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*odd_texts(), *SPACED]
    rows = pieces.decode(pieces.encode(documents(spark, texts), model), model).collect()
    plain = [processor.encode((t[1] if isinstance(t, tuple) else t) or "") for t in texts]
    assert Counter((tuple(r.ids), r.text) for r in rows) == Counter((tuple(ids), processor.decode(ids)) for ids in plain)


def test_packing_places_every_token_once(spark):
    path = jobs.tokenizer_file(jobs.WORD_MODEL)
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts()[:8], *SPACED, "don't WE'LL 'S x<|endoftext|>y ΑΣ İ ½ 12", *(" ".join(["word"] * n) for n in range(100, 2100, 100))]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents(spark, texts), path).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.WINDOW
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_empty_table_packs_to_nothing(spark):
    assert packing.pack(documents(spark, []), jobs.tokenizer_file(jobs.WORD_MODEL)).count() == 0


def test_plan_uses_up_the_histogram_and_wastes_little():
    rng = np.random.default_rng(0)
    histogram = Counter(rng.integers(1, 128, 50_000).tolist())
    plan = packing.plan(dict(histogram), 128)
    used = Counter()
    for classes, n in plan:
        assert sum(classes) <= 128
        for k in classes:
            used[k] += n
    assert used == histogram
    assert sum(n for _, n in plan) <= 1.01 * sum(k * n for k, n in histogram.items()) / 128


def test_nonnegative_least_squares_meets_its_conditions():
    rng = np.random.default_rng(1)
    a, b = rng.random((12, 30)), rng.random(12) * 10
    x = packing.nonnegative_least_squares(a, b)
    gain = a.T @ (b - a @ x)
    assert x.min() >= 0 and gain.max() < 1e-6 and np.abs(gain[x > 0]).max() < 1e-6


def test_a_read_through_input_leaves_no_freed_memory_behind(monkeypatch):
    import pyarrow as pa

    from glasswing.llm import words

    calls = []
    monkeypatch.setattr(words, "release", lambda: calls.append(1))
    batch = pa.RecordBatch.from_pydict({"text": ["one two", None, "three"]})
    found = words.pieces(iter([batch, batch]), size=5)
    assert next(found).num_rows == 1 and not calls
    assert sum(p.num_rows for p in found) == 5 and calls == [1]
