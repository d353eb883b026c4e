"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation (higher-order array functions
are interpreted, but still run on the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-9


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value (NULL included) passes through."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def uniform(seed: int, *keys: str | Column) -> Column:
    """Deterministic uniform draw in [0, 1) from a seed and row keys.

    The first 32 bits of md5("seed:key1:key2...") divided by 2^32.  It depends
    only on the values, never on partitioning or task order, so a split or a
    sample is the same on every rerun and on every cluster size.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def sigmoid(z: Column, clip: float = 500.0) -> Column:
    zc = F.greatest(F.least(z, F.lit(clip)), F.lit(-clip))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-zc))


def softmax(logits: str | Column) -> Column:
    """Max-shifted softmax of an array of class scores.

    A single score is a binary sigmoid output and becomes ``[1 - s, s]``.
    """
    z = col(logits)
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    s = sigmoid(F.element_at(z, 1))
    return F.when(F.size(z) == 1, F.array(F.lit(1.0) - s, s)).otherwise(
        F.transform(e, lambda x: x / total)
    )


def argmax(arr: str | Column) -> Column:
    """0-based index of the largest entry, the lowest index on ties."""
    a = col(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def ranked_entries(arr: str | Column) -> Column:
    """Array of struct(neg, idx) sorted so the largest value comes first, ties by lower index."""
    a = col(arr)
    return F.array_sort(
        F.transform(a, lambda v, i: F.struct((-v).alias("neg"), i.alias("idx")))
    )


def log_sum_exp(arr: str | Column) -> Column:
    a = col(arr)
    m = F.array_max(a)
    return m + F.log(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def clean_sql(name: str) -> str:
    """SQL text of :func:`clean` for a column name."""
    x = f"CAST({quote(name)} AS DOUBLE)"
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def clean(c: str | Column) -> Column:
    """A numeric value as a double, with NaN turned into NULL.

    For a column name the expression is parsed from SQL text in one call,
    which keeps plans with hundreds of such columns quick to build.
    """
    if isinstance(c, str):
        return F.expr(clean_sql(c))
    return nan_to_null(c.cast("double"))
