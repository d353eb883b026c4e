"""Small documents for the tests; all texts, names and credentials are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long"


def documents(spark, texts):
    """A documents table with a clashing extra column; pairs give their own ids."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, None, len(t or ""), 7) for i, t in rows], SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def odd_texts() -> list:
    """Null, empty, blank, long, repeated and non-Latin texts, and a null and a repeated id."""
    long = " ".join(prose(1, 30_000))
    copy = " ".join(prose(2, 60))
    return [None, "", " \n\t ", long, copy, copy, "日本 語 テスト é ß", "one two", (None, copy), (4, copy), (99, "a\x0bb\x1cc\x85d  e ")]
