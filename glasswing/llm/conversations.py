"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or an optional system message followed by turns of user and
assistant.  Messages are kept, given another role or deleted, and empty ones are inserted.
What a prefix of a conversation leaves open is one of four states, so a run of messages is
described by the cost of getting from each state to each other.  Costs computed forwards and
backwards meet in the middle and name the state in which the best repair passes it; both
halves are then solved alike, in space proportional to their length.  Long conversations are cut into segments
that are described, and later solved, independently of one another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasswing.llm.components import written

SEGMENT_BITS = 12
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 40
FAULTS = ("", "blank", "duplicate", "truncated")
SOUND_PAIRS = ("su", "ua", "au")
Table = tuple[tuple[int, ...], tuple[int, ...]]  # cost of each way (from, to), and the order of its edits among those from one state


def following(state: int) -> int:
    """The role that comes next, unless a system message opens the conversation."""
    return ASSISTANT if state == USER else USER


@cache
def edges(kind: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits, and the first in ASCII order among them, that take a message from one state to another.

    ``kind`` is the initial of the role (s, u, a, other) plus four times the fault.
    """
    initial, fault = kind % 4, FAULTS[kind // 4]
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for inserted in range(3):
            ways = [(3, "D", state)]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                ways.append((2 + extra, "R", following(state)))
                if initial == 0 and state == NONE:
                    ways.append((extra, "K", SYSTEM))
                elif initial in (1, 2) and initial + 1 == following(state):
                    ways.append((extra, "K", following(state)))
            for cost, edit, end in ways:
                way = (2 * inserted + cost, "I" * inserted + edit)
                found[start, end] = min(found.get((start, end), way), way)
            state = following(state)
    return found


@cache
def message(kind: int) -> Table:
    ways = edges(kind)
    order = {edit: i for i, edit in enumerate(sorted({edit for _, edit in ways.values()}))}
    pairs = [(a, b) for a in range(4) for b in range(4)]
    return tuple(ways[p][0] if p in ways else NEVER for p in pairs), tuple(order[ways[p][1]] if p in ways else 0 for p in pairs)


# How a conversation ends from each state: a missing assistant message, or a whole turn, is added.
ENDINGS = ("", "II", "I", "")
END: Table = (tuple(2 * len(ENDINGS[a]) if b == ASSISTANT else NEVER for a in range(4) for b in range(4)), (0,) * 16)


@lru_cache(100_000)
def onwards(costs: tuple[int, ...], order: tuple[int, ...], table: Table) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """One step forwards: the least cost taken out, what each state costs above it, and the order of their edits.

    Edits that lead to different states differ before either ends, as each ends with a message.
    So their order stays, whatever follows.
    """
    ways = [min((costs[a] + table[0][4 * a + b], order[a], table[1][4 * a + b]) for a in range(4)) for b in range(4)]
    least = min(way[0] for way in ways)
    ranks = {way: i for i, way in enumerate(sorted({way[1:] for way in ways}))}
    return least, tuple(min(way[0] - least, NEVER) for way in ways), tuple(ranks[way[1:]] for way in ways)


@lru_cache(100_000)
def back(costs: tuple[int, ...], table: Table) -> tuple[int, ...]:
    """One step backwards: what each state costs above the cheapest."""
    ways = [min(table[0][4 * a + b] + costs[b] for b in range(4)) for a in range(4)]
    return tuple(min(way - min(ways), NEVER) for way in ways)


def only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else NEVER for s in range(4))


def crossings(tables: list[Table], enter: int, leave: int) -> list[int]:
    """The state behind each step of the cheapest way, the first in ASCII order among several."""
    if len(tables) == 1:
        return [leave]
    half = len(tables) // 2
    costs, order = only(enter), (0,) * 4
    for table in tables[:half]:
        _, costs, order = onwards(costs, order, table)
    rest = only(leave)
    for table in reversed(tables[half:]):
        rest = back(rest, table)
    state = min(range(4), key=lambda s: (costs[s] + rest[s], order[s]))
    return crossings(tables[:half], enter, state) + crossings(tables[half:], state, leave)


def described(kinds: list[int]) -> Table:
    """A run of messages as one step."""
    costs, orders = [], []
    for enter in range(4):
        total, above, order = 0, only(enter), (0,) * 4
        for kind in kinds:
            least, above, order = onwards(above, order, message(kind))
            total += least
        costs += [min(total + c, NEVER) for c in above]
        orders += order
    return tuple(costs), tuple(orders)


@lru_cache(20_000)
def edits(kinds: tuple[int, ...], enter: int, leave: int) -> tuple[tuple[str, str], ...]:
    """The edits of each message, and the initials of the roles that they give (a dash where none)."""
    out = []
    for kind, state in zip(kinds, crossings([message(k) for k in kinds], enter, leave)):
        letters, roles = edges(kind)[enter, state][1], ""
        for letter in letters:
            if letter != "D":
                enter = SYSTEM if letter == "K" and kind % 4 == 0 else following(enter)
            roles += "-" if letter == "D" else " sua"[enter]
        out.append((letters, roles))
    return tuple(out)


def repair(messages: DataFrame) -> DataFrame:
    """Every edit that turns damaged conversations into sound ones at the least cost.

    ``messages`` has ``conv_id, turn, role, text``; other columns are ignored.  Messages stand in the order of
    turn, null first, then role and text.  A message without ``conv_id`` belongs to no conversation and is left out; a null
    role or text counts as one space.  The fault of a message is ``blank``, ``duplicate`` (role and
    text of an earlier one), ``truncated`` (not ended by . ! or ?) or empty.

    Blank messages and duplicates are deleted (D, cost 3).  Others are kept (K, 0), given the role of user or
    assistant (R, 2) or deleted, and empty messages are inserted (I, 2); a truncated one that stays costs 1 more.
    Of equally cheap repairs, the one whose letters come first in ASCII order is taken.

    Returns one row per edit: ``conv_id, place, step`` (the order), ``edit, cost, fault, turn, was, role, text``; ``was`` is the
    role before (null where inserted) and ``role`` the one after (null where deleted).
    """
    rows = messages.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("was"), F.coalesce("text", F.lit(" ")).alias("text"))
    keys = ["conv_id", "turn", "was", "text", "copy"]
    # Sorted by range, a conversation of any size spreads over tasks, and so do its copies of one message.
    placed = written(rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy").withColumn("place", F.monotonically_increasing_id()), "messages")
    seen = placed.select("conv_id", "place", F.sha2(F.concat(F.length("was").cast("string"), F.lit(":"), "was", "text"), 256).alias("digest"))
    firsts = seen.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.position(F.substring("was", 1, 1), F.lit("sua"))
    coded = placed.select("conv_id", "place", F.when((F.col("was") == "") | (initial == 0), 3).otherwise(initial - 1).alias("initial"), last.alias("last")).join(firsts, "place", "left")
    fault = F.when(F.col("last") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    segment = F.shiftright("place", SEGMENT_BITS).alias("segment")
    segments = written(coded.groupBy("conv_id", segment).agg(F.sort_array(F.collect_list(F.struct("place", (F.col("initial") + 4 * fault).alias("kind")))).alias("rows")), "segments")
    key = segments.select("conv_id").schema["conv_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [described([row["kind"] for row in rows]) for rows in batch.column("rows").to_pylist()]
            lists = [pa.array([t[i] for t in tables], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("segment"), *lists], names=["conv_id", "segment", "costs", "orders"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for parts in batch.column("parts").to_pylist():
                tables = [(tuple(p["costs"]), tuple(p["orders"])) for p in parts]
                states = [NONE, *crossings([*tables, END], NONE, ASSISTANT)[:-1]]
                out += [(p["first"], a, b, i == len(parts) - 1) for i, (p, a, b) in enumerate(zip(parts, states, states[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names=["first", "enter", "leave", "ends"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, letters, roles = [], [], []
            for rows, enter, leave, ends in zip(*(batch.column(c).to_pylist() for c in ("rows", "enter", "leave", "ends"))):
                found = edits(tuple(row["kind"] for row in rows), enter, leave)
                places += [row["place"] for row in rows]
                letters += [f[0] for f in found]
                roles += [f[1] for f in found]
                if ends:
                    letters[-1] += ENDINGS[leave]
                    roles[-1] += "ua"[2 - len(ENDINGS[leave]) :]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(letters, pa.string()), pa.array(roles, pa.string())], names=["place", "edits", "roles"])

    first = F.col("rows")[0]["place"].alias("first")
    tables = segments.mapInArrow(describe, f"conv_id {key}, segment long, costs array<long>, orders array<long>").join(segments.select("conv_id", "segment", first), ["conv_id", "segment"])
    met = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "costs", "orders"))).alias("parts")).select("parts").mapInArrow(meet, "first long, enter int, leave int, ends boolean")
    solved = segments.select("rows", first).join(met, "first").select("rows", "enter", "leave", "ends").mapInArrow(solve, "place long, edits string, roles string")
    coded_faults = segments.select(F.inline("rows")).select("place", F.floor(F.col("kind") / 4).cast("int").alias("fault"))
    every = placed.join(solved, "place").join(coded_faults, "place").select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    given, own = F.substring(F.col("roles"), F.col("step") + 1, F.lit(1)), F.col("edit") != "I"
    return every.select(
        "conv_id", "place", "step", "edit",
        (F.when(F.col("edit") == "D", 3).when(F.col("edit") == "K", 0).otherwise(2) + F.when(F.col("edit").isin("K", "R") & (F.col("fault") == 3), 1).otherwise(0)).alias("cost"),
        F.when(own, F.element_at(F.array(*map(F.lit, FAULTS)), F.col("fault") + 1)).alias("fault"), F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("was")).alias("was"),
        F.when(F.col("edit") == "K", F.col("was")).when(given == "u", "user").when(given == "a", "assistant").alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
    )


class Summary:
    """What is known of one conversation after each of its edits."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(FAULTS, 0)
        self.turns, self.low, self.turn = 0, None, None
        self.illegal, self.before, self.cost = 0, None, 0
        self.audit, self.digest, self.any = [], hashlib.sha256(), False

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, was: str | None, role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            self.counts[fault] += 1
            if turn is not None and turn != self.turn:
                self.low = turn if self.low is None else self.low
                self.turns, self.turn = self.turns + 1, turn
            self.illegal += self.before is not None and self.before + was[:1] not in SOUND_PAIRS
            self.before = was[:1]
        if role is not None:
            self.digest.update(f"{chr(10) if self.any else ''}{role}:{text}".encode())
            self.any = True

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.turn - self.low + 1 - self.turns
        return gaps, *(self.counts[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def summarise(repairs: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: what was wrong, the edits, and a digest of the result.

    ``gaps`` counts the turns missing between the first and the last; ``illegal`` counts neighbours whose roles don't follow each other.
    The digest is of the repaired messages as ``role:text``, joined by newlines.  Tasks read
    conversations as streams, so a long one needs no memory beyond its letters.
    """
    columns = ["edit", "cost", "fault", "turn", "was", "role", "text"]
    key = repairs.select("conv_id").schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, schema = None, None, None

        def out(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["conv_id", *SUMMARY])

        for batch in batches:
            schema, done = batch.schema, []
            for conv, *row in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *columns])):
                if summary is None or conv != current:
                    if summary:
                        done.append((current, *summary.row()))
                    current, summary = conv, Summary()
                summary.add(*row)
            yield out(done)
        if summary:
            yield out([(current, *summary.row())])

    kinds = ", ".join(f"{c} {'string' if c in SUMMARY[-2:] else 'long'}" for c in SUMMARY)
    return repairs.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", *columns).mapInArrow(run, f"conv_id {key}, {kinds}")
