"""Secret scans with DataFrame functions only.

Known forms (assigned passwords and tokens, access keys, long hexadecimal runs) are
found by patterns.  Any other long token of letters and digits is judged by tests of
randomness: is its alphabet used evenly (chi-squared), does it switch between the
halves of the alphabet as chance would (runs), and do neighbouring characters not
depend on each other (serial correlation)?  The three give one p-value under the
hypothesis that the token is random, as a key is.  Tokens that are too regular are
discarded at a controlled false-discovery rate, separately for each band of lengths,
since a short token gives a test less to work with; the others are secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glasswing.llm.components import written

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA([A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
# The other candidates: encoded runs of 20 characters or more with both a letter and a digit.
# An equals sign may stand in front, since a key is often the value of a setting or URL parameter.
TOKEN = r"(?<![A-Za-z0-9+/_-])((?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+=*+)"
KINDS = ("assign", "access", "hex", "random")
PATTERNS = ((ASSIGN, 6), (ACCESS, 16), (HEX, 24), (TOKEN, 20))
# A text without a long run and without any of these words holds no secret.
LONG_RUN = "[A-Za-z0-9+/_-]{20}"
ASSIGNED = ("passw", "secret", "token", "apikey", "api_key")
DISCARDED = 0.05
BANDS = (28, 40, 64)
BINS = 400
MARK = "[SECRET]"


def _places(text: Column, pattern: str, least: int, kind: int) -> Column:
    """Spans of all matches whose group has ``least`` characters, leftmost first and without overlap.

    Each piece of the split is the text up to a match and the match; what follows the
    last match is one more piece, so lengths add up to positions.
    """
    whole = rf"(?s)(?:.*?({pattern}))|.+"
    take = lambda group: F.regexp_extract_all(text, F.lit(whole), F.lit(group))
    pieces = F.arrays_zip(take(0).alias("piece"), take(1).alias("found"), take(2).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.char_length(piece["piece"])
        span = F.struct((end - F.char_length(piece["found"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.char_length(piece["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, empty, step, lambda state: state["spans"])


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, after Abramowitz and Stegun 26.2.17."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * poly
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _chi_normal(x: Column, df: Column) -> Column:
    """A chi-squared value as a standard normal one, after Wilson and Hilferty."""
    return (F.cbrt(x / df) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)


def randomness(tokens: Column) -> Column:
    """``tokens`` (structs with a ``value``) with ``p``: how well each fits a random text over its encoding's alphabet.

    One step builds on the fields of the steps before it, so nothing is computed twice.
    """

    def add(name: str, value) -> None:
        nonlocal tokens
        tokens = F.transform(tokens, lambda t: t.withField(name, value(t)))

    add("body", lambda t: F.translate(F.regexp_replace(t["value"], "=+$", ""), "-_", "+/"))
    digits, upper = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    encodings = (
        ("^[0-9a-f]+$", digits + "abcdef"), ("^[0-9A-F]+$", digits + "ABCDEF"), ("^[A-Z2-7]+$", upper + "234567"),
        ("^[0-9a-z]+$", digits + upper.lower()), ("^[0-9A-Z]+$", digits + upper), ("", digits + upper + upper.lower() + "+/"),
    )
    add("alphabet", lambda t: F.coalesce(*(F.when(t["body"].rlike(form), F.lit(letters)) for form, letters in encodings)))
    add("chars", lambda t: F.split(t["body"], ""))
    add("n", lambda t: F.size(t["chars"]).cast("double"))
    add("size", lambda t: F.char_length(t["alphabet"]).cast("double"))
    add("x", lambda t: F.transform(t["chars"], lambda c: F.instr(t["alphabet"], c) - (t["size"] + 1) / 2))
    add("mean", lambda t: _total(t["x"]) / t["n"])
    add("high", lambda t: _total(F.transform(t["x"], lambda x: (x > 0).cast("double"))))
    add("next", lambda t: F.slice(t["x"], 2, F.size(t["x"])))
    add("last", lambda t: F.slice(t["x"], 1, F.size(t["x"]) - 1))
    # Chi-squared: squared counts of the characters against an even use of the alphabet.
    count = lambda t, c: t["n"] - F.char_length(F.replace(t["body"], c, F.lit("")))
    add("squares", lambda t: _total(F.transform(F.array_distinct(t["chars"]), lambda c: F.pow(count(t, c), F.lit(2.0)))))
    add("even", lambda t: _chi_normal(t["squares"] * t["size"] / t["n"] - t["n"], t["size"] - 1))
    # Runs: changes between the lower and the upper half of the alphabet.
    add("runs", lambda t: 1 + _total(F.zip_with(t["last"], t["next"], lambda a, b: ((a > 0) != (b > 0)).cast("double"))))
    add("twice", lambda t: 2 * t["high"] * (t["n"] - t["high"]))
    add("change", lambda t: (t["runs"] - t["twice"] / t["n"] - 1) / F.sqrt(F.greatest(t["twice"] * (t["twice"] - t["n"]) / (t["n"] * t["n"] * (t["n"] - 1)), F.lit(0.05))))
    # Serial correlation of neighbours.
    add("spread", lambda t: _total(F.transform(t["x"], lambda x: (x - t["mean"]) * (x - t["mean"]))))
    add("serial", lambda t: _total(F.zip_with(t["last"], t["next"], lambda a, b: (a - t["mean"]) * (b - t["mean"]))) / F.greatest(t["spread"], F.lit(1e-9)) * F.sqrt(t["n"]))
    add("three", lambda t: F.pow(F.greatest(t["even"], F.lit(0.0)), F.lit(2.0)) + t["change"] * t["change"] + t["serial"] * t["serial"])
    add("z", lambda t: _chi_normal(t["three"], F.lit(3.0)))
    add("p", lambda t: _tail(t["z"]))
    return tokens


def _band(length: Column) -> Column:
    out = F.lit(len(BANDS))
    for i, limit in reversed(list(enumerate(BANDS))):
        out = F.when(length < limit, i).otherwise(out)
    return out


def candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_known`` (spans of known forms) and ``_others`` (tokens with length band and p-value)."""
    suspect = F.col("text").rlike(LONG_RUN)
    for word in ASSIGNED:
        suspect = suspect | F.contains(F.lower("text"), F.lit(word))
    text = F.when(suspect, F.col("text")).otherwise(F.lit(""))
    known, tokens = F.concat(*(_places(F.col("_screened"), p, n, k) for k, (p, n) in enumerate(PATTERNS[:3]))), _places(F.col("_screened"), *PATTERNS[3], 3)
    docs = docs.withColumn("_screened", text).withColumn("_known", F.when(F.col("_screened") != "", known)).withColumn("_tokens", F.when(F.col("_screened") != "", tokens))
    free = F.filter("_tokens", lambda t: ~F.exists("_known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    judged = F.transform(randomness(free), lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end"), _band(t["n"]).alias("band"), t["p"].alias("p")))
    bare = F.transform("_known", lambda k: F.struct(k["start"].alias("start"), k["kind"].alias("kind"), k["end"].alias("end")))
    return docs.withColumn("_others", judged).withColumn("_known", bare).drop("_screened", "_tokens")


def limits(found: DataFrame, rate: float = DISCARDED) -> list[float]:
    """For each length band, the p-value up to which tokens are discarded (Benjamini and Hochberg).

    Works on counts in bins of p-values, so one row a bin leaves the corpus.
    """
    bins = found.select(F.explode("_others").alias("t")).groupBy(F.col("t.band").alias("band"), F.ceil(F.sqrt("t.p") * BINS).alias("bin")).count()
    ranked = bins.withColumn("rank", F.sum("count").over(Window.partitionBy("band").orderBy("bin"))).withColumn("all", F.sum("count").over(Window.partitionBy("band")))
    p = F.pow(F.col("bin") / BINS, F.lit(2.0))
    passed = {r["band"]: r["p"] for r in ranked.where(p <= rate * F.col("rank") / F.col("all")).groupBy("band").agg(F.max(p).alias("p")).collect()}
    return [passed.get(band, 0.0) for band in range(len(BANDS) + 1)]


def secrets(thresholds: list[float]) -> Column:
    """All secret spans of a row of ``candidates``, by start and then kind."""
    least = F.array(*map(F.lit, thresholds))
    random = F.filter("_others", lambda t: t["p"] > F.get(least, t["band"]))
    bare = F.transform(random, lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.array_sort(F.concat(F.coalesce("_known", none), F.coalesce(bare, none)))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row: an array of ``start, kind, end`` in code points, the end exclusive.

    ``kind`` is an index into ``KINDS``.  A null or empty text has no spans.  Only
    ``doc_id`` and ``text`` are read.
    """
    found = written(candidates(docs.select(F.col("doc_id").cast("long"), "text")).drop("text"), "secrets")
    return found.select("doc_id", secrets(limits(found)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all columns and rows stay."""
    # The row stands aside as one value, so its columns may have any names.
    found = candidates(docs.select(F.struct("*").alias("row"), "text"))
    thresholds = limits(found)

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        new = F.struct(span["end"].alias("at"), F.concat(state["out"], before, F.lit(MARK)).alias("out"))
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], new).otherwise(inside)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.char_length("text")))
    spans = secrets(thresholds)
    clean = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, step, rest)).otherwise(F.col("text"))
    return found.withColumn("_spans", spans).select(F.col("row").withField("text", clean).alias("row")).select("row.*")
