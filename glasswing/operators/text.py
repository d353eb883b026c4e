"""Text corpora: ingest of labelled review lines, vocabulary, encoding to fixed
length id sequences, decoding, and corpus statistics.

Tokenisation is lower-casing followed by taking the runs of ``[a-z0-9]``
(everything else separates words), done with ``regexp_extract_all`` on the
JVM.  The vocabulary has a fixed maximum size, so after it is built it is
read back on the driver and shipped to the tasks: encoding and decoding
need no join and no shuffle.  Corpus statistics first reduce
to a table keyed by id or by length, whose size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPECIALS = [("[PAD]", 0), ("[UNK]", 1), ("[CLS]", 2), ("[SEP]", 3)]
PAD, UNK, CLS, SEP = 0, 1, 2, 3
TOKEN_PATTERN = "[a-z0-9]+"
# Leading/trailing white space in the Unicode sense, plus the ASCII separators 0x1C-0x1F.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def clean_text(c) -> "F.Column":
    """Remove U+FFFD replacement characters, then trim Unicode white space."""
    return F.regexp_replace(F.regexp_replace(c, "\ufffd", ""), EDGE_SPACE, "")


def ingest_lines(lines: DataFrame) -> DataFrame:
    """path, line_no, split, label, text for every non-blank line.

    ``path`` looks like ``reviews/<split>/<positive|negative>-NNNNN.txt``.
    """
    text = clean_text(F.col("line"))
    fname = F.regexp_extract("path", r"([^/]*)$", 1)
    label = F.when(fname.startswith("positive"), 1).when(fname.startswith("negative"), 0)
    return lines.select(
        "path", "line_no",
        F.regexp_extract("path", r"^reviews/([^/]+)/", 1).alias("split"),
        label.cast("int").alias("label"),
        text.alias("text"),
    ).where(F.length("text") > 0)


def tokens(c) -> "F.Column":
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def build_vocab(texts: DataFrame, size: int = 5000) -> DataFrame:
    """token, id, count: four specials, then the size - 4 most frequent tokens."""
    counts = texts.select(F.explode(tokens(F.col("text"))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count")
    )
    # A per-partition top-k followed by one small merge; the window then sees <= size rows.
    top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(max(0, size - len(SPECIALS)))
    ranked = top.select(
        "token",
        (F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("token").asc())) + len(SPECIALS) - 1)
        .cast("int").alias("id"),
        F.col("count").cast("long").alias("count"),
    )
    specials = texts.sparkSession.createDataFrame(
        [(t, i, None) for t, i in SPECIALS], "token string, id int, count bigint"
    )
    return specials.unionByName(ranked)


def vocab_dict(vocab: DataFrame) -> dict[str, int]:
    """The vocabulary on the driver; its size is bounded by the build parameter."""
    return {r["token"]: int(r["id"]) for r in vocab.select("token", "id").collect()}


def encode(texts: DataFrame, vocab: dict[str, int], keep: list[str], max_len: int = 128,
           special: bool = False) -> DataFrame:
    """keep..., ids: token ids cut to ``max_len`` and right-padded with 0.

    Tasks look up all tokens of a batch in a hash table, so the size of the
    vocabulary doesn't matter.
    """
    words = {t: i for t, i in vocab.items() if i >= len(SPECIALS)}
    known, ids = pa.array(list(words), pa.string()), np.array([*words.values(), UNK], np.int32)
    room = max_len - 2 if special else max_len
    cut = texts.select(*keep, F.slice(tokens(F.col("text")), 1, room).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("ids")
            # Unknown tokens have no position, and take the last id, which stands for them.
            at = pc.fill_null(pc.index_in(found.flatten(), value_set=known), len(known)).to_numpy()
            sizes = np.diff(found.offsets.to_numpy())
            out = np.full((len(found), max_len), PAD, np.int32)
            out[:, int(special) : room + int(special)][np.arange(room) < sizes[:, None]] = ids[at]
            if special:
                out[:, 0], out[np.arange(len(out)), sizes + 1] = CLS, SEP
            ends = pa.array(np.arange(len(out) + 1, dtype=np.int32) * max_len)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(out.ravel()))], names=batch.schema.names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema.fields[:-1])
    return cut.mapInArrow(run, f"{schema}, ids array<int>")


def decode(seqs: DataFrame, vocab: dict[str, int], keep: list[str]) -> DataFrame:
    """keep..., text: the tokens of each sequence, read from an array by their ids."""
    inv = {i: t for t, i in vocab.items()}
    inv[UNK] = "[UNK]"
    lookup = F.array(*[F.lit(inv.get(i)) for i in range(max(inv) + 1)])
    words = F.transform(F.filter("ids", lambda i: i != PAD), lambda i: F.get(lookup, i))
    return seqs.select(*keep, F.array_join(words, " ").alias("text"))


def real_length(ids="ids"):
    return F.size(F.filter(ids, lambda i: i != PAD))


def sequence_lengths(seqs: DataFrame, short: int = 5, long_share: float = 0.95) -> DataFrame:
    """Per split: length distribution from a (split, length) histogram."""
    hist = seqs.groupBy("split", real_length().alias("length")).agg(F.count(F.lit(1)).alias("c"))
    stats = hist.groupBy("split").agg(
        F.sum("c").alias("n"), F.min("length").alias("min"), F.max("length").alias("max"),
        (F.sum(F.col("length") * F.col("c")) / F.sum("c")).alias("mean"),
        F.sum(F.col("length").cast("double") ** 2 * F.col("c")).alias("_ss"),
        F.sum(F.when(F.col("length") < short, F.col("c")).otherwise(0)).alias("n_short"),
    )
    longs = hist.join(stats.select("split", "max"), "split").groupBy("split").agg(
        F.sum(F.when(F.col("length") >= long_share * F.col("max"), F.col("c")).otherwise(0)).alias("n_long")
    )
    w = Window.partitionBy("split").orderBy("length")
    cum = hist.select("split", "length", F.sum("c").over(w).alias("_cum"), F.col("c"))
    med = cum.join(stats.select("split", "n"), "split").groupBy("split").agg(
        F.min(F.when(F.col("_cum") > F.floor((F.col("n") - 1) / 2), F.col("length"))).alias("_m1"),
        F.min(F.when(F.col("_cum") > F.floor(F.col("n") / 2), F.col("length"))).alias("_m2"),
    )
    j = stats.join(longs, "split").join(med, "split")
    var = F.greatest(F.col("_ss") / F.col("n") - F.col("mean") * F.col("mean"), F.lit(0.0))
    return j.select(
        "split", F.col("n").cast("long").alias("n"), F.col("min").cast("int").alias("min"),
        F.col("max").cast("int").alias("max"), "mean", ((F.col("_m1") + F.col("_m2")) / 2.0).alias("median"),
        F.sqrt(var).alias("sd"), F.col("n_short").cast("long").alias("n_short"),
        F.col("n_long").cast("long").alias("n_long"),
        (F.col("n_short") > 0.1 * F.col("n")).alias("warn_short"),
        (F.col("n_long") > 0.3 * F.col("n")).alias("warn_long"),
    )


def padding_ratio(seqs: DataFrame, warn_pct: float = 50.0) -> DataFrame:
    agg = seqs.groupBy("split").agg(
        F.sum(F.size("ids")).cast("long").alias("slots"),
        F.sum(F.size(F.filter("ids", lambda i: i == PAD))).cast("long").alias("padding"),
    )
    pct = 100.0 * F.col("padding") / F.col("slots")
    return agg.select("split", "slots", "padding", pct.alias("pct"), (pct > warn_pct).alias("warn"))


def id_counts(seqs: DataFrame) -> DataFrame:
    return seqs.select(F.explode(F.filter("ids", lambda i: i != PAD)).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("n")
    )


def token_frequencies(seqs: DataFrame, vocab: DataFrame, k: int = 15) -> DataFrame:
    counts = id_counts(seqs).cache()
    total = counts.agg(F.sum("n").alias("_t")).withColumn("_j", F.lit(1))
    top = counts.orderBy(F.col("n").desc(), F.col("id").asc()).limit(k)
    ranked = top.select("id", "n", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("id"))).cast("int").alias("rank"))
    names = vocab.select(F.col("id").alias("id"), F.col("token"))
    return (
        ranked.join(names, "id", "left").withColumn("_j", F.lit(1)).join(F.broadcast(total), "_j")
        .select("rank", F.col("id").cast("int").alias("id"), "token", F.col("n").cast("long").alias("n"),
                (100.0 * F.col("n") / F.col("_t")).alias("pct"))
    )


def vocab_coverage(seqs: DataFrame, warn_pct: float = 60.0) -> DataFrame:
    agg = id_counts(seqs).agg(
        F.sum("n").cast("long").alias("tokens"), F.count(F.lit(1)).cast("long").alias("distinct"),
        F.min("id").cast("int").alias("min_id"), F.max("id").cast("int").alias("max_id"),
        F.count_if(F.col("n") == 1).cast("long").alias("hapax"),
    )
    pct = 100.0 * F.col("hapax") / F.col("distinct")
    return agg.select("tokens", "distinct", "min_id", "max_id", "hapax", pct.alias("hapax_pct"), (pct > warn_pct).alias("warn"))


def zipf_slope(seqs: DataFrame, top: int = 200, min_ids: int = 10) -> DataFrame:
    ranked = id_counts(seqs).orderBy(F.col("n").desc(), F.col("id").asc()).limit(top)
    ranked = ranked.select("n", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("id"))).alias("r"))
    agg = ranked.agg(
        F.count(F.lit(1)).cast("int").alias("n_ids"),
        F.regr_slope(F.log(F.col("n").cast("double")), F.log(F.col("r").cast("double"))).alias("_s"),
    )
    slope = F.when(F.col("n_ids") > min_ids, F.col("_s"))
    return agg.select("n_ids", slope.alias("slope"), (F.abs(slope + 1) < 0.3).alias("is_zipfian"))


def token_fertility(texts: DataFrame, low: float = 2.0, high: float = 8.0) -> DataFrame:
    f = F.length("text") / F.greatest(F.size(tokens(F.col("text"))), F.lit(1))
    agg = texts.select(f.alias("f")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("f").alias("mean"), F.min("f").alias("min"), F.max("f").alias("max")
    )
    return agg.withColumn("flag", F.when(F.col("mean") < low, "low").when(F.col("mean") > high, "high").otherwise("ok"))


def unknown_rate(seqs: DataFrame, keep: list[str]) -> DataFrame:
    n = real_length()
    unk = F.size(F.filter("ids", lambda i: i == UNK))
    return seqs.select(*keep, n.cast("int").alias("n_tokens"), unk.cast("int").alias("n_unknown"),
                       F.when(n > 0, 100.0 * unk / n).alias("pct"))

