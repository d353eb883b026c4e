"""Near-duplicate join on word shingles: which texts share 80% of their shingles?

Two sets that similar share one of their rarest shingles, so texts meet in tiles: one for each
of those shingles and each band of sizes that can reach the threshold.  This misses no
pair.  How rare a shingle is comes from a sample and only decides how full tiles get.

A tile of thousands of copies never becomes all its pairs.  A text first meets one other of
its tiles, the one that it shares most of them with.  What that links is a group, and texts of different
groups in a tile are then compared inside tasks.  Hashed bitmaps bound the overlap of
two texts from above, and sorted shingles are intersected where that bound allows a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasswing.llm.components import components, written
from glasswing.llm.words import GOLDEN, hashes, mix, pieces, split, texts, window_hashes

WIDTH = 5
PERCENT = 80
BITS = 1024
TURNS = 2
BAND = 8
SAMPLE = 5_000
COMMON = 200_000
HELD = 2_000_000
SLOTS = 1 << 22
BLOCK = 1_000


def shingle_sets(column: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, a text without words none."""
    codes, bounds, words = split(pc.ascii_lower(pc.fill_null(column.cast(pa.string()), "")))
    found = hashes(texts(words))[codes]
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = min(width, b - a)
        out.append(np.unique(window_hashes(found[a:b] + np.uint64(n), n)) if n else np.empty(0, np.uint64))
    return out


def digests(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sums over each set that together tell sets apart."""
    mixed = [mix(s + GOLDEN) for s in sets]
    low, high = (np.array([part.sum(dtype=np.uint64) for part in parts], np.uint64) for parts in (mixed, [m * m for m in mixed]))
    return low.view(np.int64), high.view(np.int64)


def listed(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit values as an Arrow column of lists."""
    flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.array(flat))


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts of a sample hold, sorted, and how many do.

    They only decide in which order shingles are taken, so the sample changes no result.
    """
    share = min(1.0, SAMPLE / max(1, docs.count()))
    drawn = docs.where(F.xxhash64("doc_id", F.length("text")) / 2.0**64 + 0.5 <= share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, times = np.unique(np.concatenate([np.empty(0, np.uint64), *shingle_sets(piece.column("text"), width)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["shingle", "times"])

    counts = drawn.select("text").mapInArrow(run, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times")).where("times >= 3")
    common = counts.orderBy(F.desc("times"), "shingle").limit(COMMON).toArrow()
    known, often = common.column("shingle").to_numpy().view(np.uint64), common.column("times").to_numpy()
    order = np.argsort(known)
    return known[order], often[order]


def tile_keys(sets: list[np.ndarray], common: tuple[np.ndarray, np.ndarray], percent: int = PERCENT) -> list[np.ndarray]:
    """The tiles of each set, as keys made of a shingle and a band of sizes.

    With t = percent / 100, sets that reach t share at least t * n shingles of the larger one, so some shingle
    is among the first n - t * n + 1 of both in any common order.  Rare ones come first.
    """
    known, often = common
    reach = 100 / percent
    band = BAND * math.log(reach) if percent < 100 else 1.0
    out = []
    for own in sets:
        n = len(own)
        if not n:
            out.append(own)
            continue
        if len(known):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            # Sets are sorted, so equally frequent shingles stand in one order everywhere.
            own = own[np.argsort(np.where(known[at] == own, often[at], 0), kind="stable")]
        first = mix(own[: n - -(-percent * n // 100) + 1])
        # A set near the upper end of its band also meets the next one.
        bands = {math.floor(math.log(n) / band + 1e-9), math.floor(math.log(n * reach) / band + 1e-9)}
        out.append(np.concatenate([mix(first + np.uint64(b) * GOLDEN) for b in sorted(bands)]))
    return out


def signatures(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n, low, high, bits, keys``: set size, a 128-bit digest of the set, its bitmap and its tiles."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = shingle_sets(piece.column("text"), width)
            low, high = digests(sets)
            columns = [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low), pa.array(high), listed([bitmap(s) for s in sets]), listed(tile_keys(sets, shared.value, percent))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "low", "high", "bits", "keys"])

    return docs.mapInArrow(run, "doc_id long, n long, low long, high long, bits array<long>, keys array<long>")


def shingles_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``row, values``: the shingles of the texts in ``wanted`` (``row, doc_id, low, high``).

    Texts are left out early by a table of ``SLOTS`` bits, which has one size for any number of
    ids; the join behind it is exact.
    """
    slot = F.pmod(F.xxhash64("doc_id"), SLOTS).cast("int").alias("slot")
    held = np.zeros(SLOTS, bool)
    held[wanted.select(slot).distinct().toArrow().column("slot").to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(held))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for piece in pieces(iter([batch.filter(pa.array(held[batch.column("slot").to_numpy()]))])):
                sets = shingle_sets(piece.column("text"), width)
                low, high = digests(sets)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(low), pa.array(high), listed(sets)], names=["doc_id", "low", "high", "values"])

    found = docs.where("doc_id is not null").select("doc_id", "text", slot).mapInArrow(run, "doc_id long, low long, high long, values array<long>")
    return found.join(wanted, ["doc_id", "low", "high"]).select("row", "values")


def flat_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a batch, and the size of each set."""
    return column.flatten().to_numpy().view(np.uint64), np.diff(column.offsets.to_numpy())


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A hashed bitmap of a set, as 64-bit words: at least two bits for each shingle."""
    bits = BITS << max(0, math.ceil(math.log2(max(1, len(shingles)) * 2 / BITS)))
    out = np.zeros(bits, bool)
    out[shingles % np.uint64(bits)] = True
    return np.packbits(out).view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps as they would be with fewer bits."""
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] | bits[..., half:]
    return bits


class Bounded:
    """Texts held by a task that ask whether a text read behind them may be similar, by bitmaps."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray, flat: np.ndarray, lengths: np.ndarray, percent: int):
        self.rows, self.sizes, self.percent = rows, sizes, percent
        self.open = np.arange(len(rows))
        self.flat, self.lengths, self.starts = flat, lengths, np.cumsum(lengths) - lengths

    def shared(self, near: np.ndarray, n: int, bits: np.ndarray) -> np.ndarray:
        """The most shingles that each text can share with another one."""
        # Each bit that only one side has is a shingle that the other side lacks.
        lacks = lambda x, y: np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64)
        out = np.zeros(len(near), np.int64)
        for words in np.unique(self.lengths[near]):
            same = self.lengths[near] == words
            width = min(int(words), len(bits))
            x, y = folded(self.flat[self.starts[near[same]][:, None] + np.arange(words)], width), folded(bits, width)
            out[same] = np.minimum(self.sizes[near[same]] - lacks(x, y), n - lacks(y, x))
        return out

    def met(self, n: int, values: np.ndarray) -> np.ndarray:
        """The rows that reach the similarity with a text; they look no further."""
        own = self.sizes[self.open]
        near = self.open[100 * np.minimum(own, n) >= self.percent * np.maximum(own, n)]
        if len(near):
            # 100 i >= p (a + b - i) is (100 + p) i >= p (a + b).
            near = near[(100 + self.percent) * self.shared(near, n, values) >= self.percent * (self.sizes[near] + n)]
            self.open = np.setdiff1d(self.open, near, assume_unique=True)
        return self.rows[near]


class Exact(Bounded):
    """The same by intersection of sorted shingles."""

    def shared(self, near: np.ndarray, n: int, shingles: np.ndarray) -> np.ndarray:
        sizes = self.sizes[near]
        ends = np.cumsum(sizes)
        mine = self.flat[np.repeat(self.starts[near] - ends + sizes, sizes) + np.arange(ends[-1])]
        at = np.minimum(np.searchsorted(shingles, mine), n - 1)
        return np.add.reduceat(shingles[at] == mine, ends - sizes, dtype=np.int64)


def meet(visits: DataFrame, members: DataFrame, table: DataFrame, kind: type[Bounded], percent: int) -> DataFrame:
    """``row, unit, other``: each visit of a text to a ``unit`` where some member is similar, and that member.

    ``table`` has ``row, n, values``.  A task holds a bounded number of visitors' shingles, and members pass by.
    """
    load = visits.groupBy("unit").agg(F.ceil(F.sum("n") / HELD).cast("int").alias("shares"))
    come = visits.join(load, "unit").select("unit", F.pmod(F.xxhash64("row"), "shares").cast("int").alias("share"), F.lit(0).alias("side"), "row")
    stay = members.join(load, "unit").select("unit", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(1).alias("side"), "row")
    keys = ["unit", "share", "side", "row"]
    dealt = come.unionByName(stay).join(table, "row").repartition("unit", "share").sortWithinPartitions(*keys).select(*keys, "n", "values")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, held = None, [], None
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy() for c in keys[:3]])
            edges = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            found = []
            for start, stop in zip(edges[:-1], edges[1:]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if at != (at := tuple(key[:2, start])):
                    parts, held = [], None
                rows, sizes = part.column("row").to_numpy(), part.column("n").to_numpy()
                flat, lengths = flat_sets(part.column("values"))
                if key[2, start] == 0:
                    parts.append((rows, sizes, flat, lengths))
                    continue
                if parts:
                    held, parts = kind(*map(np.concatenate, zip(*parts)), percent), []
                ends = np.cumsum(lengths)
                for i, row in enumerate(rows.tolist() if held else ()):
                    if not len(held.open):
                        break
                    near = held.met(int(sizes[i]), flat[ends[i] - lengths[i] : ends[i]])
                    found.append((near, np.full(len(near), at[0]), np.full(len(near), row)))
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, map(np.concatenate, zip(*found)))], names=["row", "unit", "other"])

    return dealt.mapInArrow(run, "row long, unit long, other long")


def _groups(links: DataFrame, hops: int = 3) -> DataFrame:
    """``row, own``: linked texts grouped by a text that a few links reach.

    Such a group lies inside one component, which is all that the search needs to
    leave out pairs; it takes no loop over the links.
    """
    ranked = lambda name: F.struct(F.xxhash64(name).alias("order"), F.col(name).alias("id"))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(ranked("b")).alias("b")).select(F.col("a").alias("row"), F.least(ranked("a"), F.col("b"))["id"].alias("own"))
    step = least.select(F.col("row").alias("own"), F.col("own").alias("next"))
    for _ in range(hops - 1):
        least = least.join(step, "own").select("row", F.col("next").alias("own"))
    return least


def _open(tiles: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """Tiles that hold several groups: each text's group, and a text drawn anew each turn with its own."""
    own = tiles.withColumn("own", F.col("row")) if groups is None else tiles.join(groups, "row", "left").withColumn("own", F.coalesce("own", "row"))
    tile = Window.partitionBy("key")
    drawn = F.min(F.struct(F.xxhash64("row", F.lit(turn)).alias("order"), F.col("row").alias("hub"), F.col("own").alias("main"))).over(tile)
    marked = own.select("*", drawn.alias("drawn"), F.min("own").over(tile).alias("least"), F.max("own").over(tile).alias("most"))
    return marked.where("least != most").select("key", "row", "n", "own", "drawn.hub", "drawn.main")


def lacking(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many bits of each row of ``x`` the row of ``y`` lacks."""
    return np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64)


def across(part: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``row, unit`` of texts in whole, sorted tiles that may be similar to one of another group there.

    The text of the smaller group is the one that looks for a link with the other group.
    """
    row, own, size, n, block = (part.column(c).to_numpy() for c in ("row", "own", "size", "n", "block"))
    places = np.stack([part.column(c).to_numpy() for c in ("key", "low", "high")])
    inner = places[1] == places[2]
    edges = np.concatenate([[0], np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1, [len(row)]])
    ends = np.repeat(edges[1:], np.diff(edges))
    flat, lengths = flat_sets(part.column("values"))
    starts = np.cumsum(lengths) - lengths
    found, at, step = [np.empty((2, 0), np.int64)], np.arange(len(row)), 1
    # Each text meets the next one of its tile, then the one after that, and so on.
    while len(at := at[at + step < ends[at]]):
        a, b = at, at + step
        step += 1
        fits = (own[a] != own[b]) & (inner[a] | (block[a] != block[b])) & (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b]))
        a, b = a[fits], b[fits]
        for x, y in np.unique(np.stack([lengths[a], lengths[b]]), axis=1).T.tolist():
            same = (lengths[a] == x) & (lengths[b] == y)
            i, j = a[same], b[same]
            left, right = (folded(flat[starts[k][:, None] + np.arange(words)], min(x, y)) for k, words in ((i, x), (j, y)))
            shared = np.minimum(n[i] - lacking(left, right), n[j] - lacking(right, left))
            near = (100 + percent) * shared >= percent * (n[i] + n[j])
            i, j = i[near], j[near]
            first = (size[i] < size[j]) | ((size[i] == size[j]) & (own[i] < own[j]))
            found.append(np.stack([np.where(first, row[i], row[j]), np.where(first, own[j], own[i])]))
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def _across(tiles: DataFrame, groups: DataFrame, table: DataFrame, percent: int) -> DataFrame:
    """``row, unit``: texts that may be similar to one of another group, the ``unit``, by their bitmaps.

    Tiles are cut into blocks, so that a task holds two blocks at most, and each pair of blocks meets in one task.
    """
    sizes = groups.groupBy("own").agg(F.count("*").alias("size"))
    own = tiles.join(groups.join(sizes, "own"), "row", "left").select("key", "row", F.coalesce("own", "row").alias("own"), F.coalesce("size", F.lit(1)).alias("size"))
    tile = Window.partitionBy("key")
    blocks = F.ceil(F.count("*").over(tile) / BLOCK).cast("int")
    marked = own.select("*", blocks.alias("blocks"), F.min("own").over(tile).alias("least"), F.max("own").over(tile).alias("most")).where("least != most")
    dealt = marked.withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["key", "low", "high"]
    placed = dealt.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "row", "own", "size").join(table, "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def met(part: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, across(part, percent))], names=["row", "unit"])

        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if kept is not None:
                batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
            # The last tile may go on in the next batch.
            inside = np.ones(batch.num_rows, bool)
            for c in keys:
                inside &= batch.column(c).to_numpy() == batch.column(c)[-1].as_py()
            begin = int(inside.argmax())
            kept = batch.slice(begin)
            if begin:
                yield met(batch.slice(0, begin))
        if kept is not None:
            yield met(kept)

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "row long, unit long").distinct()


def _links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: links that connect all texts that any links connect."""
    alone = F.count("*").over(Window.partitionBy("key")) == 1
    every = sets.select("row", "n", F.explode("keys").alias("key")).select("key", "row", F.col("n").cast("int").alias("n"))
    tiles = written(every.withColumn("alone", alone).where("not alone").drop("alone"), "tiles")
    small = written(tiles.select("row").distinct().join(sets.drop("keys"), "row").withColumnRenamed("bits", "values"), "bitmaps")

    def linked(near: DataFrame, members: DataFrame) -> DataFrame:
        # Bitmaps have decided whose shingles are looked at.
        maybe = near.join(small.select("row", "n"), "row")
        within = members.join(maybe.select("unit").distinct(), "unit", "left_semi")
        wanted = maybe.select("row").unionByName(within.select("row")).distinct().join(small.drop("values"), "row")
        texts_ = written(shingles_of(docs, wanted.select("row", "doc_id", "low", "high"), width).withColumn("n", F.size("values").cast("long")).dropDuplicates(["row"]), "shingles")
        return meet(maybe, within, texts_, Exact, percent).select(F.col("row").alias("a"), F.col("other").alias("b"))

    links, groups = None, None
    for turn in range(TURNS):
        # The text met is the one that shares most tiles.
        shared = _open(tiles, groups, turn).where("own != main and row != hub").groupBy("row", "n", "hub").agg(F.count("*").alias("times"))
        visits = written(shared.groupBy("row", "n").agg(F.max_by("hub", F.struct("times", "hub")).alias("unit")), "visits")
        hubs = visits.select("unit", F.col("unit").alias("row")).distinct()
        near = written(meet(visits, hubs, small.select("row", "n", "values"), Bounded, percent).select("row", "unit"), "maybe")
        found = linked(near, hubs)
        links = written(found if links is None else links.unionByName(found), "found")
        groups = written(_groups(links), "groups") if turn < TURNS - 1 else None
    # A large group of near copies is one unit from here on, however its texts found each other.
    groups = written(components(links).select(F.col("id").alias("row"), F.col("component").alias("own")), "groups")
    near = written(_across(tiles, groups, small.select("row", "n", "values"), percent), "near")
    wanted = near.select("unit").distinct()
    members = groups.select(F.col("own").alias("unit"), "row").unionByName(wanted.select("unit", F.col("unit").alias("row"))).distinct()
    return links.unionByName(linked(near, members))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts link when their sets of ``width``-word shingles, A-Z lowered, share at
    least ``percent`` % of their union; ``component_id`` is the smallest ``doc_id``
    reachable by links, itself included.  A text without words has no shingles and
    links with nothing.  A row with a null ``doc_id`` stays and has no component.
    Rows that repeat a ``doc_id`` are texts of their own.  Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    every = written(signatures(docs, width, percent).withColumn("row", F.monotonically_increasing_id()), "signatures")
    full = every.where("doc_id is not null and n > 0")
    # Equal sets are one class; only its first text takes part in the comparisons.
    classes = written(full.groupBy("n", "low", "high").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("n", "low", "high", "first.*"), "classes")
    sets = full.join(classes.select("row"), "row", "left_semi")
    groups = components(_links(docs, sets, width, percent))
    known = classes.join(groups, classes["row"] == groups["id"], "left").select("n", "low", "high", "doc_id", F.coalesce("component", "row").alias("component"))
    least = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = known.join(least, "component").select("n", "low", "high", "component_id")
    out = every.select(F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("low")).alias("low"), "doc_id", "n", "high").join(named, ["n", "low", "high"], "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
