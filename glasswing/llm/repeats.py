"""Removal of passages that repeat across documents.

A word goes when it lies in a run of 13 words that also stands in a document with
a smaller id.  Three steps find these runs:

1. Runs that recur are confirmed by digests.  Sending every run through a shuffle
   would cost more than the texts, so runs travel in bundles: of the short word
   groups in a run, the one with the smallest hash is its anchor; equal runs have
   equal anchors, and neighbouring runs mostly share theirs.
2. Each recurring passage is read once, from the first document that holds it, and
   sent to the shards of documents that hold it too.
3. A shard compiles its passages into an Aho-Corasick automaton of short phrases and
   streams its documents through it.  Every run of a passage contains a whole phrase;
   from there the match is extended word by word in both directions.

An automaton grows with its shard, not with the corpus, and each text meets one.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasswing.llm.components import written
from glasswing.llm.words import GOLDEN, hashes, mix, pieces, split, texts, window_hashes

RUN = 13
ANCHOR = 5
PHRASE = (RUN + 1) // 2  # every run holds a whole one of the phrases that a passage is cut into
SHARD_BYTES = 4_000_000
SENT_IDS = 2_000_000
WHITE = b" \t\n\v\f\r"


def bundles(words: np.ndarray, bounds: np.ndarray, run: int = RUN, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(anchor, text, first word, first digest, digests) of all runs; the digests come last, in order."""
    n = len(words) - run + 1
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.uint64, int, int, int, np.uint32))
    groups, least = window_hashes(words, anchor), None
    for k in range(run - anchor + 1):
        part = groups[k : k + n]
        least = part.copy() if least is None else np.minimum(least, part, out=least)
    whole = owner[:n] == owner[run - 1 :]
    at = np.flatnonzero(whole)
    least, digests = least[at], (window_hashes(words, run)[at] >> np.uint64(32)).astype(np.uint32)
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])
    first = np.flatnonzero(new)
    return least[first], owner[at[first]], at[first] - bounds[owner[at[first]]], first, digests


def _bundled(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            codes, bounds, words = split(piece.column("text"))
            least, owner, start, first, digests = bundles(hashes(texts(words))[codes], bounds)
            packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((np.append(first, len(digests)) * 4).astype(np.int32)), pa.py_buffer(digests)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(least.view(np.int64)), piece.column("doc_id").take(pa.array(owner)), piece.column("tag").take(pa.array(owner)), pa.array(start, pa.int32()), packed],
                names=["anchor", "doc_id", "tag", "start", "runs"],
            )

    return docs.where("doc_id is not null").select("doc_id", "tag", "text").mapInArrow(run, "anchor long, doc_id long, tag int, start int, runs binary")


def _recurring(bundled: DataFrame) -> DataFrame:
    """``doc_id, home, home_tag, first, last``: which runs of an earlier text does a document repeat?

    ``home`` is the first document with the runs that start at its words ``first`` to
    ``last``.  Rows come sorted by anchor and document, so the first document seen with
    a run is the earliest; only the runs of the last anchor are carried to the next batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried, known = np.empty(0, np.uint64), np.empty((3, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy().view(np.uint64)
            runs = batch.column("runs")
            offsets = np.frombuffer(runs.buffers()[1], np.int32)[runs.offset : runs.offset + len(runs) + 1] // 4
            digests = np.frombuffer(runs.buffers()[2], np.uint32)[offsets[0] : offsets[-1]]
            row = np.repeat(np.arange(len(runs)), np.diff(offsets))
            start = batch.column("start").to_numpy()[row] + np.arange(len(row)) - (offsets[:-1] - offsets[0])[row]
            docs = batch.column("doc_id").to_numpy()[row]
            keys = mix(anchors[row] + digests * GOLDEN)
            names, first, place = np.unique(np.concatenate([carried, keys]), return_index=True, return_inverse=True)
            earliest = np.concatenate([known, [docs, batch.column("tag").to_numpy()[row], start]], axis=1)[:, first]
            own = place[len(carried) :]
            last = np.unique(own[anchors[row] == anchors[-1]])
            if anchors[0] == anchors[-1] and len(carried):
                last = np.unique(np.concatenate([last, place[: len(carried)]]))
            home, tag, at = earliest[:, own]
            carried, known = names[last], earliest[:, last]
            found = np.flatnonzero(docs > home)
            if not len(found):
                continue
            # Neighbouring runs that are neighbours in the earlier text too make one row.
            joined = (np.diff(found) == 1) & (np.diff(row[found]) == 0) & (np.diff(home[found]) == 0) & (np.diff(tag[found]) == 0) & (np.diff(at[found]) == 1)
            begins = np.flatnonzero(np.concatenate([[True], ~joined]))
            ends = np.append(begins[1:], len(found)) - 1
            columns = [docs[found[begins]], home[found[begins]], tag[found[begins]].astype(np.int32), at[found[begins]].astype(np.int32), at[found[ends]].astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["doc_id", "home", "home_tag", "first", "last"])

    return bundled.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(run, "doc_id long, home long, home_tag int, first int, last int")


def _passages(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``shard, home, passage``: the words of the recurring runs, read from their first document.

    ``wanted`` has one row for each shard and home, with the ``runs`` that the shard repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            out = []
            for text, shard, home, runs in zip(*(piece.column(c).to_pylist() for c in ("text", "shard", "home", "runs"))):
                words, spans = text.encode().split(), []
                for first, last in sorted((r["first"], r["last"]) for r in runs):
                    if spans and first <= spans[-1][1] + 1:
                        spans[-1][1] = max(last, spans[-1][1])
                    else:
                        spans.append([first, last])
                out += [(shard, home, b" ".join(words[first : last + RUN])) for first, last in spans]
            shards, homes, passages = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(homes, pa.int64()), pa.array(passages, pa.binary())], names=["shard", "home", "passage"])

    homes = wanted.select(F.col("home").alias("doc_id")).distinct()
    if homes.count() <= SENT_IDS:
        # So few ids fit in every task, and other texts need not travel to the join.
        docs = docs.join(F.broadcast(homes), "doc_id", "left_semi")
    joined = docs.select(F.col("doc_id").alias("home"), F.col("tag").alias("home_tag"), "text").join(wanted, ["home", "home_tag"])
    return joined.select("text", "shard", "home", "runs").mapInArrow(run, "shard int, home long, passage binary").distinct()


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading bytes are equal; most matches end early, so the first parts read are short."""
    n, at, size = min(len(a), len(b)), 0, 128
    while at < n:
        other = a[at : min(n, at + size)] != b[at : min(n, at + size)]
        if other.any():
            return at + int(other.argmax())
        at, size = at + size, 4 * size
    return n


class Automaton:
    """Finds every run of some passages in a text."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        self.passages = [(home, np.frombuffer(b" " + text + b" ", np.uint8)) for home, text in passages]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, passage) in enumerate(self.passages):
            spaces = np.flatnonzero(passage == 32)[::PHRASE].tolist()
            # Bytes are read as Latin-1, so places in the string are places in the bytes.
            line = passage.tobytes().decode("latin-1")
            for start, stop in zip(spaces, spaces[1:]):
                places.setdefault(line[start : stop + 1], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for phrase, found in places.items():
            self.automaton.add_word(phrase, (len(phrase), found))
        self.automaton.make_automaton()

    def repeated(self, words: list[bytes], doc_id: int) -> np.ndarray | None:
        """Which words lie in a run of a passage whose home is an earlier document; None if none does."""
        if not self.passages or len(words) < RUN:
            return None
        line = b" " + b" ".join(words) + b" "
        text, spaces, gone, reached = np.frombuffer(line, np.uint8), None, None, {}
        for end, (length, places) in self.automaton.iter(line.decode("latin-1")):
            at = end + 1 - length
            for number, start in places:
                home, passage = self.passages[number]
                # A match goes on along its diagonal; what it has covered is not read again.
                if home >= doc_id or reached.get((number, at - start), -1) > at:
                    continue
                if spaces is None:
                    spaces, gone = np.flatnonzero(text == 32), np.zeros(len(words), bool)
                stop = at + _common(text[at:], passage[start:])
                begin = at + 1 - _common(text[at::-1], passage[start::-1])
                reached[number, at - start] = stop
                first, last = np.searchsorted(spaces, (begin, stop))
                if last - 1 - first >= RUN:
                    gone[first : last - 1] = True
        return gone if gone is not None and gone.any() else None


def without(text: bytes, words: list[bytes], gone: np.ndarray) -> bytes:
    """The text without some of its words; a removed word takes the white space before it along."""
    out, at = [], 0
    for word, drop in zip(words, gone.tolist()):
        end = text.index(word, at) + len(word)
        if not drop:
            out.append(text[at:end])
        at = end
    return b"".join(out).lstrip(WHITE)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_words`` and ``n_removed``.

    Words are cut at ASCII white space and compared as they are.  Repeats inside one
    document stay, and so do texts shorter than 13 words.  A null text stays null and
    has no words.  Rows with a null ``doc_id`` stay whole and remove nothing
    elsewhere.  Other columns pass through, but for ones named as the two counts.
    """
    docs = docs.drop("n_words", "n_removed")
    kept = docs.columns
    # Rows that share a doc_id but not a text keep their own passages.
    keyed = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("tag"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = lambda key: F.pmod(F.xxhash64(key), F.lit(1 + size // SHARD_BYTES)).cast("int").alias("shard")
    found = _recurring(_bundled(keyed)).select(shard(F.col("doc_id")), "home", "home_tag", "first", "last")
    wanted = written(found.groupBy("shard", "home", "home_tag").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "recurring")
    passages = _passages(keyed.where("text is not null"), wanted)
    row = F.struct(*kept)
    of = F.col("doc_id").cast("long")
    rows = docs.select(shard(F.coalesce(of, F.xxhash64("text"))), of.alias("id"), F.lit(None).cast("binary").alias("passage"), row.alias("row"))
    sent = passages.select("shard", F.col("home").alias("id"), "passage", F.lit(None).cast(rows.schema["row"].dataType).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, automaton = None, [], None
        for piece in pieces(b.append_column("text", pc.struct_field(b.column("row"), "text")) for b in batches):
            results = []
            for of, doc_id, passage, text in zip(*(piece.column(c).to_pylist() for c in ("shard", "id", "passage")), piece.column("text").cast(pa.binary()).to_pylist()):
                if of != shard:
                    shard, waiting, automaton = of, [], None
                if passage is not None:
                    waiting.append((doc_id, passage))
                    continue
                # A shard's passages come before its documents.
                automaton = automaton or Automaton(waiting)
                words = (text or b"").split()
                gone = None if doc_id is None else automaton.repeated(words, doc_id)
                left = text if gone is None else without(text, words, gone)
                results.append((None if left is None else left.decode(), len(words), 0 if gone is None else int(gone.sum())))
            part = piece.filter(piece.column("passage").is_null())
            columns = dict(zip(kept, part.column("row").flatten()))
            columns["text"] = pa.array([r[0] for r in results], pa.string())
            columns["n_words"] = pa.array([r[1] for r in results], pa.int64())
            columns["n_removed"] = pa.array([r[2] for r in results], pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    stream = sent.unionByName(rows).repartition("shard").sortWithinPartitions("shard", F.col("passage").isNull())
    return stream.mapInArrow(run, schema)
