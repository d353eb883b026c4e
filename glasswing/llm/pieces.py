"""SentencePiece encoding and decoding through a table of distinct chunks.

In a model whose pieces never reach past a white-space marker, a text's
segmentation is the chain of its marked words' segmentations.  So each distinct
marked word is segmented once, and its ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasswing.llm.words import IdTable, pieces, split, texts

MARK = "▁"
# Texts with spaces in a row, at an end, or with literal markers: their chunks are no single marked words.
IRREGULAR = "  |^ | $|▁"


class Encoder:
    """Encodes texts as the library does, each distinct marked word once."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("the model has pieces that cross a white-space marker")
        self.begins = np.array([name.startswith(MARK) for name in names])
        self.table = IdTable(self.find)

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words, segmented many to a text; a word begins at each piece with a marker."""
        lines = [" ".join(words[i : i + 64]) for i in range(0, len(words), 64)]
        ids = np.array([i for ids in self.processor.encode(lines, num_threads=1) for i in ids], np.int64)
        return ids, np.diff(np.append(np.flatnonzero(self.begins[ids]), len(ids)))

    def encode(self, column: pa.Array) -> pa.Array:
        """A list of ids for every text; irregularly spaced texts are segmented whole."""
        odd = pc.fill_null(pc.match_substring_regex(column, IRREGULAR), False)
        codes, bounds, words = split(pc.if_else(odd, "", column), " ")
        ids, bounds = self.table.join(codes, bounds, texts(words))
        out = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
        if not pc.any(odd).as_py():
            return out
        whole = pa.array(self.processor.encode(column.filter(odd).to_pylist(), num_threads=1), out.type)
        place = np.where(odd, len(out) + np.cumsum(odd) - 1, np.arange(len(out)))
        return pa.concat_arrays([out, whole]).take(pa.array(place))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """Kept by a Python worker from one task to the next."""
    return Encoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids array<int>``: what the library's ``encode`` gives for every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text has no ids.  The model (under a megabyte) is read where the job is
    started and goes to the tasks with the function.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), encoder(model).encode(piece.column("text"))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, text``: the library's ``decode`` of every row's ids; null ids give an empty text."""
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [processor.decode(ids.values.tolist()) if ids.is_valid and len(ids.values) else "" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
