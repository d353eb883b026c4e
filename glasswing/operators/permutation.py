"""Permutation importance: the drop in a model's score when one feature's values
are shuffled across rows.

A global shuffle would need one sort of the whole table per repeat.  Instead
each repeat hashes the rows into random blocks of bounded size, orders each
block by a second hash and gives every row the values of the next row in its
block (cyclically), which is a random derangement inside the block.  One
window per repeat, partitioned by block, serves all features: variant f of a
row takes feature f from its donor and keeps the rest.  All variants of all
repeats are scored in one pass and the score drops aggregated by
(model, feature, repeat).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasswing.functions.columns import uniform

BLOCK_ROWS = 1024


def permuted_variants(df: DataFrame, key: str, features: list[str], target: str, repeats: int = 10,
                      seed: int = 42, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """key, _y, _r (repeat), _f (feature shuffled or '' for the baseline), features..."""
    n = df.count()
    blocks = max(1, math.ceil(n / block_rows))
    base = df.select(key, F.col(target).cast("double").alias("_y"), *[F.col(f).cast("double").alias(f) for f in features])
    parts = [base.select(key, "_y", F.lit(-1).alias("_r"), F.lit("").alias("_f"), *features)]
    for r in range(repeats):
        blk = F.floor(uniform(seed + 7919 * r, key) * blocks).cast("int")
        w = Window.partitionBy("_blk").orderBy("_u", key)
        donor = base.withColumn("_blk", blk).withColumn("_u", uniform(seed + 104729 * r, key)).select(
            "*",
            *[F.coalesce(F.lead(f).over(w), F.first(f).over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .alias(f"_d_{f}") for f in features],
        )
        variants = F.array(*[
            F.struct(F.lit(f).alias("_f"), *[(F.col(f"_d_{g}") if g == f else F.col(g)).alias(g) for g in features])
            for f in features
        ])
        parts.append(donor.select(key, "_y", F.lit(r).alias("_r"), F.inline(variants)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def permutation_importance(df: DataFrame, key: str, features: list[str], target: str,
                           predict: Callable[[DataFrame, list[str]], DataFrame], repeats: int = 10,
                           seed: int = 42) -> DataFrame:
    """model_id, feature, mean, sd, rank: R^2 drop (baseline minus permuted).

    ``predict(frame, keep)`` returns ``keep..., model_id, prediction``.
    """
    variants = permuted_variants(df, key, features, target, repeats, seed)
    preds = predict(variants, [key, "_y", "_r", "_f"])
    err = F.col("_y") - F.col("prediction")
    scores = preds.where(F.col("prediction").isNotNull()).groupBy("model_id", "_r", "_f").agg(
        (1 - F.sum(err * err) / (F.var_pop("_y") * F.count(F.lit(1)))).alias("r2")
    )
    # The baseline is looked up beside the other scores: a join would score all variants twice.
    model = Window.partitionBy("model_id")
    based = scores.select("*", F.min("_r").over(model).alias("_first"), F.max(F.when(F.col("_r") == -1, F.col("r2"))).over(model).alias("_base"))
    drops = based.where((F.col("_r") >= 0) & (F.col("_first") == -1)).select(
        "model_id", F.col("_f").alias("feature"), (F.col("_base") - F.col("r2")).alias("drop")
    )
    agg = drops.groupBy("model_id", "feature").agg(F.avg("drop").alias("mean"), F.stddev_pop("drop").alias("sd"))
    w = Window.partitionBy("model_id").orderBy(F.col("mean").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))
