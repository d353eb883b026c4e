"""Line-first quality rules.

Every line of a text is judged by itself: does it carry more marks than words,
is it a navigation bar, is it site boilerplate, does it stutter or repeat a few words?
Failing lines are removed, and a document that loses too much of its text, or
that fails the document measures, is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasswing.llm.words import pieces, utf8

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST = 0.5
# Words over which the variety of a line is measured.
STRETCH = 100

# Phrases of site furniture.  A sentence may speak of them, so they must make up a good part of their line.
BOILERPLATE = (
    b"all rights reserved", b"accept cookies", b"accept all cookies", b"uses cookies", b"use cookies", b"cookie policy",
    b"cookie settings", b"enable javascript", b"javascript is disabled", b"terms of use", b"terms of service",
    b"terms and conditions", b"privacy policy", b"lorem ipsum", b"our newsletter", b"click here to", b"share on facebook",
    b"share on twitter", b"share on linkedin", b"powered by wordpress", b"powered by drupal", b"page not found",
    b"access denied", b"add to cart", b"add to basket", b"skip to content", b"skip to main content", b"back to top",
)
BOILERPLATE_SHARE = 0.25
MENU = frozenset(
    b"home about us contact login logout log sign in out up register search menu next previous prev sitemap faq help blog news shop cart".split()
)
# A line is searched for the phrases only if it has the second-last word of one.
TRIGGERS = frozenset(phrase.split()[-2] for phrase in BOILERPLATE)
# Marks between the entries of a navigation bar; all but the first also stand in names and quotations.
DIVIDERS = tuple(c.encode() for c in "|»›•·")
OPENING = {"»".encode(): "«".encode(), "›".encode(): "‹".encode()}
SENTENCE_ENDS = tuple(c.encode() for c in ".!?。！？…")
MARKS = b"#*$%&|<>{}[]=~^_\\@+"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_share double, failed_lines map<string,long>, clean_text string"
)


def monotonous(words: list[bytes]) -> bool:
    """Does a line of few distinct words repeat itself, or is it only long?

    The share of distinct words falls with length in any prose, so it is taken as the
    mean over stretches of equal length; the last one ends with the line.  A passage
    longer than a stretch, said over and over, shows in the runs of five words instead,
    which prose of any length seldom repeats.
    """
    n = len(words)
    if n <= STRETCH:
        return len(set(words)) < 0.2 * n
    starts = [*range(0, n - STRETCH, STRETCH), n - STRETCH]
    if sum(len(set(words[i : i + STRETCH])) for i in starts) < 0.2 * STRETCH * len(starts):
        return True
    return len(set(zip(*(words[k:] for k in range(5))))) < 0.2 * n


def entries(line: bytes, words: list[bytes]) -> int:
    """Entries of a line read as a navigation bar: 1 without dividers.

    A divider other than ``|`` counts where it stands alone and closes no quotation.
    """
    found = line.count(DIVIDERS[0])
    for mark in DIVIDERS[1:]:
        if mark in line:
            found += max(0, words.count(mark) - (line.count(OPENING[mark]) if mark in OPENING else 0))
    return 1 + found


def failed_rule(line: bytes) -> str | None:
    """The first rule that a line breaks, or None; blank lines break none."""
    words = line.split()
    if not words:
        return None
    n, size = len(words), sum(map(len, words))
    doubled = line.count(b"!!") + line.count(b"??")
    low = line.lower()
    low_words = low.split()
    distinct = set(low_words)
    items = entries(line, words)
    if items >= 4 and n <= 6 * items and not words[-1].endswith(SENTENCE_ENDS) or MENU.issuperset(distinct):
        return "navigation"
    marks = size - len(line.translate(None, MARKS + b" \t\r\v\f"))
    if marks > 0.15 * size and marks > 0.5 * n or doubled >= 3 and doubled > 0.3 * n:
        return "punctuation"
    if len(line) < 300 and not TRIGGERS.isdisjoint(distinct):
        if sum(low.count(phrase) * (phrase.count(b" ") + 1) for phrase in BOILERPLATE) > BOILERPLATE_SHARE * n:
            return "boilerplate"
    if n >= 8 and (len(distinct) < 0.2 * n and monotonous(low_words) or sum(map(eq, words, words[1:])) > 0.3 * n):
        return "repetition"
    return None


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    grams = list(zip(*(words[k:] for k in range(width))))
    if len(set(grams)) == len(grams):
        return 0
    counts, total, end = Counter(grams), 0, 0
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            total += i + width - max(i, end)
            end = i + width
    return total


def judge(text: bytes, max_lost: float) -> tuple:
    """All measures of one text, in the order of the schema after ``doc_id``."""
    words, lines = text.split(), text.split(b"\n")
    chars = len(b"".join(words).decode("utf-8", "replace"))
    seen, duplicates, kept_lines, lost, failed = set(), 0, [], 0, Counter()
    for line in lines:
        if line in seen:
            duplicates += bool(line.split())
        seen.add(line)
        rule = failed_rule(line)
        if rule:
            failed[rule] += 1
            lost += len(line)
        else:
            kept_lines.append(line)
    repeats, n = repeated_words(words), len(words)
    base = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    share = lost / len(text) if text else 0.0
    symbols = sum(text.count(c) for c in SYMBOLS.encode())
    return n, chars, symbols, duplicates, repeats, base, not base and share <= max_lost, share, list(failed.items()), b"\n".join(kept_lines).decode("utf-8", "replace")


def assess(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """Quality measures, verdict and cleaned text of every document, one row per row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text has no words and is rejected.  ``max_lost`` is the largest share of
    a text's bytes that removed lines may hold.  No shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share", "failed_lines", "clean_text"]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64(), pa.map_(pa.string(), pa.int64()), pa.string()]
        for piece in pieces(batches):
            columns = zip(*(judge(t, max_lost) for t in utf8(piece.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", *names]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def keep_clean(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """The accepted documents with their failing lines removed, in the columns of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            results = [judge(t, max_lost) for t in utf8(piece.column("text"))]
            at = piece.schema.get_field_index("text")
            cleaned = piece.set_column(at, piece.schema.field(at), pa.array([r[9] for r in results], piece.schema.field(at).type))
            yield cleaned.filter(pa.array([r[6] for r in results], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
