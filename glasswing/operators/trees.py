"""Routing rows through exported tree ensembles and measuring splits from data.

A ``nodes`` table (``model_id, tree, node, left_child, right_child, feature,
threshold, value, tree_weight``) describes any number of tree models.  Its
size is that of the models, not of the data, so it is read once on the driver
and compiled into column expressions:

* for every tree, a nested ``CASE`` yields the *terminal* node of a row: the
  leaf it reaches, or the inner node where a NULL/NaN feature stops it;
* a small *path table* lists, for every possible terminal node, the nodes on
  the way to it and the direction taken at each.

Scoring, votes and staged sums are then projections over the scanned rows
(no shuffle).  Listing visited nodes or measuring node statistics joins the
per-tree terminals with the broadcast path table, and node statistics are one
hash aggregation keyed by (model, tree, node) that partially aggregates on
the map side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glasswing.functions.columns import clean
from glasswing.operators.convex import columns, summed


@dataclass
class Node:
    node: int
    left: int | None
    right: int | None
    feature: str | None
    threshold: float | None
    value: float | list[float] | None  # class shares in classification trees

    @property
    def is_leaf(self) -> bool:
        return self.left is None


@dataclass
class Tree:
    tree: int
    weight: float
    nodes: dict[int, Node] = field(default_factory=dict)

    def depths(self) -> dict[int, int]:
        out, stack = {}, [(0, 0)]
        while stack:
            n, d = stack.pop()
            if n not in self.nodes or n in out:
                continue
            out[n] = d
            nd = self.nodes[n]
            if not nd.is_leaf:
                stack += [(nd.left, d + 1), (nd.right, d + 1)]
        return out

    def parents(self) -> dict[int, int]:
        out = {}
        for nd in self.nodes.values():
            if not nd.is_leaf:
                out[nd.left] = nd.node
                out[nd.right] = nd.node
        return out

    def path_to(self, target: int) -> list[tuple[int, bool | None]]:
        """(node, went_left) from the root to ``target``; ``target`` has None."""
        parents = self.parents()
        chain = [target]
        while chain[-1] in parents:
            chain.append(parents[chain[-1]])
        chain.reverse()
        out = []
        for a, b in zip(chain, chain[1:]):
            out.append((a, self.nodes[a].left == b))
        out.append((target, None))
        return out


@dataclass
class Ensemble:
    model_id: str
    trees: list[Tree]

    @property
    def features(self) -> list[str]:
        return sorted({n.feature for t in self.trees for n in t.nodes.values() if n.feature})


def load_ensembles(nodes: DataFrame, output: str = "value") -> dict[str, Ensemble]:
    """Read a nodes table (model-sized) into ensembles, trees in ``tree`` order; leaves hold ``output``."""
    rows = nodes.dropDuplicates(["model_id", "tree", "node"]).collect()
    models: dict[str, dict[int, Tree]] = {}
    for r in rows:
        trees = models.setdefault(r["model_id"], {})
        t = trees.setdefault(r["tree"], Tree(r["tree"], float(r["tree_weight"])))
        t.nodes[r["node"]] = Node(r["node"], r["left_child"], r["right_child"], r["feature"], r["threshold"], r[output])
    return {m: Ensemble(m, [ts[k] for k in sorted(ts)]) for m, ts in sorted(models.items())}


class Router:
    """All trees of a set of models as flat numpy arrays, for vectorised routing.

    Tree ``i`` of the flattened list holds, per node slot, the feature index (-1
    at a leaf), threshold, children and value.  Routing a batch of rows is one
    gather per tree level, so the cost is rows x trees x depth array steps.
    """

    def __init__(self, models: dict[str, Ensemble]):
        self.models = models
        self.features = sorted({f for e in models.values() for f in e.features})
        fidx = {f: i for i, f in enumerate(self.features)}
        # An inner node without a usable feature or threshold stops every path
        # through it; it reads an extra feature slot that is always missing.
        self.missing_slot = len(self.features)
        self.slots = [(m, t) for m, e in models.items() for t in e.trees]
        self.offsets: dict[str, tuple[int, int]] = {}
        pos = 0
        for m, e in models.items():
            self.offsets[m] = (pos, len(e.trees))
            pos += len(e.trees)
        width = max(max(t.nodes) + 1 for _, t in self.slots)
        n = len(self.slots)
        self.feat = np.full((n, width), -1, dtype=np.int64)
        self.thr = np.zeros((n, width))
        self.left = np.zeros((n, width), dtype=np.int64)
        self.right = np.zeros((n, width), dtype=np.int64)
        self.value = np.full((n, width), np.nan)
        self.depth = 0
        for i, (_, t) in enumerate(self.slots):
            for k, nd in t.nodes.items():
                if nd.is_leaf:
                    self.value[i, k] = nd.value if isinstance(nd.value, float) else np.nan
                else:
                    usable = nd.feature in fidx and nd.threshold is not None
                    self.feat[i, k] = fidx[nd.feature] if usable else self.missing_slot
                    self.thr[i, k] = nd.threshold if usable else 0.0
                    # A child that does not exist keeps the row at this node (path stops).
                    self.left[i, k] = nd.left if nd.left in t.nodes else k
                    self.right[i, k] = nd.right if nd.right in t.nodes else k
            d = t.depths()
            self.depth = max(self.depth, max(d.values()) if d else 0)

    def walk(self, x: np.ndarray) -> np.ndarray:
        """The node at which each row (features in the order of ``features``) ends in each tree."""
        x = np.hstack([x, np.full((len(x), 1), np.nan)])
        n, width = self.feat.shape
        # A leaf reads the slot that is always missing, so no row leaves it.
        reads = np.where(self.feat < 0, self.missing_slot, self.feat).ravel()
        thresholds, children = self.thr.ravel(), np.stack([self.left, self.right], axis=2).ravel()
        starts, rows = np.arange(n) * width, np.arange(len(x))[:, None] * x.shape[1]
        node = np.zeros((len(x), n), np.int64)
        for _ in range(self.depth):
            at = starts + node
            value = x.take(rows + reads.take(at))
            node = np.where(np.isnan(value), node, children.take(2 * at + (value > thresholds.take(at))))
        return node

    def leaves(self, node: np.ndarray) -> np.ndarray:
        """Outputs of the trees for the nodes that :meth:`walk` found; NaN where a path ended early."""
        trees = np.arange(len(self.slots))[None, :]
        return np.where(self.feat[trees, node] >= 0, np.nan, self.value[trees, node])

    def inputs(self, df: DataFrame, keep: list[str]) -> tuple[DataFrame, list[str]]:
        """The kept columns and the split features, under names that don't clash."""
        names = [f"_f{i}" for i in range(len(self.features))]
        return df.select(*keep, *[clean(f).alias(n) for f, n in zip(self.features, names)]), names


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists, NaN as null."""
    flat = values.ravel()
    mask = np.isnan(flat) if flat.dtype.kind == "f" else None
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(flat, mask=mask))


def route(df: DataFrame, models: dict[str, Ensemble], keep: list[str]) -> tuple[DataFrame, Router]:
    """keep..., ``_term`` array<int> and ``_leaf`` array<double> over all trees.

    The rows travel to Python in Arrow batches with only the kept columns and
    the split features; the model (a few small arrays) ships with the task.
    Each tree level is one vectorised gather over the batch.
    """
    router = Router(models)
    src, names = router.inputs(df, keep)
    fields = [src.schema[k] for k in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["_term array<int>", "_leaf array<double>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = router.walk(columns(batch, names))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), lists(node.astype(np.int32)), lists(router.leaves(node))], names=[*keep, "_term", "_leaf"])

    return src.mapInArrow(run, schema), router


def _x(feature: str) -> Column:
    return clean(feature)


def weights(model: Ensemble) -> Column:
    return F.array(*[F.lit(t.weight) for t in model.trees])


def prefix_sums(values: Column, model: Ensemble) -> Column:
    """Array whose entry s is sum_{t <= s} weight_t * value_t (NULL after a NULL)."""
    terms = F.zip_with(values, weights(model), lambda v, w: v * w)
    return F.slice(
        F.aggregate(
            terms,
            F.array(F.lit(0.0)),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        ),
        2,
        len(model.trees),
    )


def predict(df: DataFrame, models: dict[str, Ensemble], key: str | list[str]) -> DataFrame:
    """key..., model_id, prediction for every row and model; NULL where a path ends early.

    Tasks add up the trees of each model, so only one number for each row and model leaves them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    router = Router(models)
    src, names = router.inputs(df, keys)
    schema = ", ".join([*(f"`{k}` {src.schema[k].dataType.simpleString()}" for k in keys), "model_id string", "prediction double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = router.leaves(router.walk(columns(batch, names)))
            for model, ensemble in models.items():
                start, _ = router.offsets[model]
                total = np.zeros(len(leaves))
                for i, tree in enumerate(ensemble.trees):
                    total += leaves[:, start + i] * tree.weight
                made = [pa.array([model] * len(total), pa.string()), pa.array(total, mask=np.isnan(total))]
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), *made], names=[*keys, "model_id", "prediction"])

    return src.mapInArrow(run, schema)


def path_table(spark: SparkSession, models: dict[str, Ensemble]) -> DataFrame:
    """model_id, tree, terminal, depth, node, went_left, is_leaf, value, feature, threshold.

    For every node that can end a path, the nodes from the root to it.  Its
    size is (nodes x depth) of the models, independent of the data.
    """
    rows = []
    for m, e in models.items():
        for t in e.trees:
            for term in t.nodes:
                for depth, (n, left) in enumerate(t.path_to(term)):
                    nd = t.nodes[n]
                    rows.append((m, t.tree, term, depth, n, left, nd.is_leaf, nd.value, nd.feature, nd.threshold))
    return spark.createDataFrame(
        rows,
        "model_id string, tree int, terminal int, depth int, node int, went_left boolean, "
        "is_leaf boolean, value double, feature string, threshold double",
    )


def _slot_columns(router: Router):
    """Literal arrays mapping a flat tree position to its model and tree number."""
    return (F.array(*[F.lit(m) for m, _ in router.slots]), F.array(*[F.lit(t.tree) for _, t in router.slots]))


def terminals(df: DataFrame, models: dict[str, Ensemble], keep: list[str]) -> DataFrame:
    """keep..., model_id, tree, terminal: one row per input row and tree."""
    routed, router = route(df, models, keep)
    mids, tids = _slot_columns(router)
    ex = routed.select(*keep, F.posexplode("_term").alias("_p", "terminal"))
    return ex.select(*keep, F.element_at(mids, F.col("_p") + 1).alias("model_id"),
                     F.element_at(tids, F.col("_p") + 1).alias("tree"), "terminal")


def decision_paths(df: DataFrame, models: dict[str, Ensemble], key: str) -> DataFrame:
    """Visited nodes of every row in every tree.

    Where a path ends at an inner node, ``went_left`` still records the
    comparison when the value is present (the chosen child does not exist);
    it is NULL only when the value or the threshold is missing.
    """
    spark = df.sparkSession
    feats = sorted({f for e in models.values() for f in e.features})
    values = df.select(key, *[clean(f).alias(f) for f in feats])
    term = terminals(values, models, [key] + feats)
    paths = path_table(spark, models)
    # The path table is model-sized (nodes x depth), so broadcasting it is bounded.
    joined = term.join(F.broadcast(paths), ["model_id", "tree", "terminal"])
    lookup = F.create_map(*[x for f in feats for x in (F.lit(f), F.col(f))])
    at_end = (F.col("node") == F.col("terminal")) & ~F.col("is_leaf")
    went = F.when(at_end, F.try_element_at(lookup, F.col("feature")) <= F.col("threshold")).otherwise(F.col("went_left"))
    return joined.select(key, "model_id", "tree", "depth", "node", went.alias("went_left"), "is_leaf",
                         F.when(F.col("is_leaf"), F.col("value")).alias("value"))


def end_sums(df: DataFrame, router: Router, keep: list[str], size: int,
             measure: Callable[[pa.RecordBatch, np.ndarray], np.ndarray]) -> np.ndarray:
    """``size`` sums over the rows that end at each node: an array (trees, nodes, size).

    ``measure`` gives the numbers of a batch, of shape (rows, trees, size), from its kept columns and the
    nodes where its rows end.  Only sums leave the tasks.
    """
    src, names = router.inputs(df, keep)
    trees, width = router.feat.shape

    def run(batch: pa.RecordBatch) -> np.ndarray:
        node = router.walk(columns(batch, names))
        at = (np.arange(trees) * width + node).ravel()
        values = measure(batch, node).reshape(len(at), size)
        return np.stack([np.bincount(at, values[:, i], trees * width) for i in range(size)], axis=1).ravel()

    return summed(src, run, trees * width * size).reshape(trees, width, size)


def ends_below(tree: Tree, reached: np.ndarray) -> dict[int, list[int]]:
    """For each node, the nodes at or below it where rows end."""
    out: dict[int, list[int]] = {n: [] for n in tree.nodes}
    for end in np.flatnonzero(reached).tolist():
        for node, _ in tree.path_to(end):
            out[node].append(end)
    return out


def split_gains(df: DataFrame, models: dict[str, Ensemble], target: str, boosted: set[str]) -> DataFrame:
    """Cover, variance and variance reduction of every inner node, measured on ``df``.

    For boosted models the response of tree t is the target minus the weighted outputs of the trees
    before it (rows whose earlier paths stopped early are left out); for the others it is the target.
    """
    router = Router(models)
    rows = df.select(clean(target).alias("_y"), *router.features).where("_y is not null")

    def responses(batch: pa.RecordBatch, node: np.ndarray) -> np.ndarray:
        y, leaves, parts = columns(batch, ["_y"]), router.leaves(node), []
        for m, e in models.items():
            start, n = router.offsets[m]
            before = np.zeros((len(y), n))
            if m in boosted:
                before[:, 1:] = np.cumsum(leaves[:, start : start + n] * [t.weight for t in e.trees], axis=1)[:, :-1]
            parts.append(y - before)
        return np.hstack(parts)

    def totals(batch: pa.RecordBatch, node: np.ndarray) -> np.ndarray:
        response = responses(batch, node)
        return np.stack([~np.isnan(response), np.nan_to_num(response)], axis=2)

    sums = end_sums(rows, router, ["_y"], 2, totals)
    means = sums[:, :, 1] / np.maximum(sums[:, :, 0], 1)

    def squares(batch: pa.RecordBatch, node: np.ndarray) -> np.ndarray:
        # Around the mean of their own node, so that equal responses vary by exactly nothing.
        return np.nan_to_num(responses(batch, node) - means[np.arange(len(means)), node]) ** 2

    spread = end_sums(rows, router, ["_y"], 1, squares)[:, :, 0]
    table = []
    for i, (m, tree) in enumerate(router.slots):
        depths, parents, known = tree.depths(), tree.parents(), {}
        for n, ends in ends_below(tree, sums[i, :, 0]).items():
            if ends:
                count, mean = sums[i, ends, 0], means[i, ends]
                away = mean - (count @ mean) / count.sum()
                known[n] = count.sum(), (spread[i, ends].sum() + count @ (away * away)) / count.sum()
        for n, (cover, variance) in known.items():
            node = tree.nodes[n]
            if node.is_leaf:
                continue
            sides = [known.get(c) for c in (node.left, node.right)]
            gain = None if None in sides else float(variance - sum(c / cover * v for c, v in sides))
            table.append((m, tree.tree, n, depths.get(n), node.feature, parents.get(n), int(cover), float(variance), gain))
    w = Window.partitionBy("model_id").orderBy(F.col("gain").desc_nulls_last(), F.col("tree"), F.col("node"))
    out = df.sparkSession.createDataFrame(
        table, "model_id string, tree int, node int, depth int, feature string, parent int, cover bigint, impurity double, gain double")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def impurities(counts: np.ndarray) -> np.ndarray:
    """Gini impurity and entropy (in bits) of class counts."""
    p = counts[counts > 0] / counts.sum()
    return np.array([1 - (p * p).sum(), -(p * np.log2(p)).sum()])


def class_split_gains(df: DataFrame, models: dict[str, Ensemble], label: str, classes: int) -> DataFrame:
    """How much each inner node of classification trees reduces Gini impurity and entropy on ``df``.

    ``label`` counts the classes from 0.  Gains are null when a child gets no rows.
    """
    router = Router(models)

    def measure(batch: pa.RecordBatch, node: np.ndarray) -> np.ndarray:
        own = batch.column(label).to_numpy()[:, None] == np.arange(classes)
        return np.broadcast_to(own[:, None, :], (*node.shape, classes))

    table = []
    for (m, tree), sums in zip(router.slots, end_sums(df, router, [label], max(1, classes), measure) if classes else []):
        depths = tree.depths()
        counts = {n: sums[ends].sum(axis=0) for n, ends in ends_below(tree, sums.any(axis=1)).items() if ends}
        for n, own in counts.items():
            node = tree.nodes[n]
            if node.is_leaf:
                continue
            before, gains, sides = impurities(own), [None, None], [counts.get(c) for c in (node.left, node.right)]
            if all(side is not None for side in sides):
                found = before - sum(side.sum() * impurities(side) for side in sides) / own.sum()
                gains = np.where(found < 1e-12, 0.0, found).tolist()
            table.append((m, tree.tree, n, depths.get(n), node.feature, int(own.sum()), float(before[0]), gains[0], float(before[1]), gains[1]))
    return df.sparkSession.createDataFrame(
        table, "model_id string, tree bigint, node bigint, depth int, feature string, cover bigint, "
               "gini double, gini_gain double, entropy double, entropy_gain double")


def class_votes(df: DataFrame, models: dict[str, Ensemble], classes: list[str], key: str) -> DataFrame:
    """``key, model_id, class, prob, votes, share, is_winner`` for every row, model and class.

    Leaves hold the shares of the classes.  Ties go to the first class.  A row gets nothing from a
    model in which one of its paths ends before a leaf with shares.
    """
    router = Router(models)
    src, names = router.inputs(df, [key])
    shares = np.full((*router.feat.shape, len(classes)), np.nan)
    for i, (_, tree) in enumerate(router.slots):
        for n, node in tree.nodes.items():
            if node.is_leaf and node.value is not None and len(node.value) == len(classes):
                shares[i, n] = [np.nan if v is None else v for v in node.value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shares[np.arange(len(router.slots)), router.walk(columns(batch, names))]
            for m, (start, n) in router.offsets.items():
                own = leaf[:, start : start + n]
                full = np.flatnonzero(~np.isnan(own).any(axis=(1, 2)))
                own = own[full]
                prob = np.einsum("rtc,t->rc", own, np.array([t.weight for t in models[m].trees]))
                votes = (own.argmax(axis=2)[:, :, None] == np.arange(len(classes))).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(full)), pa.array([m] * len(full), pa.string()), lists(prob), lists(votes.astype(np.int32)), pa.array(prob.argmax(axis=1).astype(np.int32))],
                    names=[key, "model_id", "prob", "votes", "winner"])

    kind = src.schema[key].dataType.simpleString()
    scored = src.mapInArrow(run, f"`{key}` {kind}, model_id string, prob array<double>, votes array<int>, winner int")
    trees = F.aggregate("votes", F.lit(0), lambda a, v: a + v)
    every = scored.select(key, "model_id", "winner", trees.alias("trees"), F.posexplode(F.arrays_zip("prob", "votes")).alias("at", "entry"))
    return every.select(
        key, "model_id", F.get(F.array(*map(F.lit, classes)), F.col("at")).alias("class"), F.col("entry.prob").alias("prob"),
        F.col("entry.votes").alias("votes"), (F.col("entry.votes") / F.col("trees")).alias("share"), (F.col("at") == F.col("winner")).alias("is_winner"))


def feature_gains(gains: DataFrame) -> DataFrame:
    g = gains.where(F.col("gain").isNotNull())
    agg = g.groupBy("model_id", "feature").agg(
        F.count(F.lit(1)).alias("splits"),
        F.sum("gain").alias("total_gain"),
        F.sum(F.col("cover") * F.col("gain")).alias("weighted_gain"),
        F.avg("gain").alias("mean_gain"),
        F.avg("cover").alias("mean_cover"),
    )
    w = Window.partitionBy("model_id")
    total = F.sum("total_gain").over(w)
    return agg.withColumn("share", F.when(total != 0, F.col("total_gain") / total))


def feature_interactions(gains: DataFrame) -> DataFrame:
    child = gains.where(F.col("gain").isNotNull()).select(
        "model_id", "tree", F.col("parent"), F.col("feature").alias("fc"), "cover", "gain"
    )
    parent = gains.select("model_id", "tree", F.col("node").alias("parent"), F.col("feature").alias("fp"))
    j = child.join(parent, ["model_id", "tree", "parent"]).where(F.col("fc") != F.col("fp"))
    return j.groupBy(
        "model_id", F.least("fc", "fp").alias("a"), F.greatest("fc", "fp").alias("b")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("cover") * F.col("gain")).alias("score"))


def tree_shapes(models: dict[str, Ensemble]) -> list[tuple]:
    """(model_id, tree, depth, n_nodes, n_leaves) from the model itself."""
    out = []
    for m, e in models.items():
        for t in e.trees:
            d = t.depths()
            out.append((m, t.tree, max(d.values()) if d else 0, len(t.nodes),
                        sum(1 for n in t.nodes.values() if n.is_leaf)))
    return out


def tree_scores(df: DataFrame, model: Ensemble, target: str) -> DataFrame:
    """Shape and R^2 of every member tree scored alone."""
    spark = df.sparkSession
    routed, router = route(df.where(clean(target).isNotNull()).select(clean(target).alias("_y"), *model.features),
                           {model.model_id: model}, ["_y"])
    tids = F.array(*[F.lit(t.tree) for t in model.trees])
    per = routed.select("_y", F.posexplode("_leaf").alias("_p", "v")).where(F.col("v").isNotNull())
    per = per.select("_y", "v", F.element_at(tids, F.col("_p") + 1).alias("tree"))
    agg = per.groupBy("tree").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(F.col("_y") - F.col("v"), 2)).alias("_ssr"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("_sst"),
    )
    shapes = spark.createDataFrame(
        [(t, d, nn, nl) for _, t, d, nn, nl in tree_shapes({model.model_id: model})],
        "tree int, depth int, n_nodes int, n_leaves int",
    )
    return shapes.join(agg, "tree", "left").select(
        "tree", "depth", "n_nodes", "n_leaves",
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.when(F.col("_sst") > 0, 1 - F.col("_ssr") / F.col("_sst")).alias("score"),
    )


def ensemble_votes(df: DataFrame, model: Ensemble, key: str, bins: int = 8) -> DataFrame:
    """Spread of member-tree outputs per row (rows that reach a leaf in every tree)."""
    routed, _ = route(df, {model.model_id: model}, [key])
    vals = routed.select(key, F.col("_leaf").alias("v")).where(~F.exists("v", lambda x: x.isNull()))
    n = len(model.trees)
    mn, mx = F.array_min("v"), F.array_max("v")
    mean = F.aggregate("v", F.lit(0.0), lambda a, x: a + x) / n
    with_m = vals.select(key, "v", mn.alias("min"), mx.alias("max"), mean.alias("mean"))
    sd = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + (x - F.col("mean")) * (x - F.col("mean"))) / n)

    def bin_of(x):
        return F.when(F.col("max") == F.col("min"), F.lit(0)).otherwise(
            F.least(F.floor((x - F.col("min")) / (F.col("max") - F.col("min")) * bins).cast("int"), F.lit(bins - 1))
        )

    hist = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                       lambda b: F.size(F.filter("v", lambda x: bin_of(x) == b)).cast("long"))
    return with_m.select(key, "min", "max", "mean", sd.alias("sd"), hist.alias("hist"))


def staged_margins(df: DataFrame, model: Ensemble, keep: list[str]) -> DataFrame:
    """keep..., margins: cumulative boosted sums after each tree (complete paths only)."""
    routed, _ = route(df, {model.model_id: model}, keep)
    return routed.where(~F.exists("_leaf", lambda x: x.isNull())).select(
        *keep, prefix_sums(F.col("_leaf"), model).alias("margins")
    )


def staged_predictions(df: DataFrame, model: Ensemble, key: str, prob: bool = False) -> DataFrame:
    """Cumulative margin at every max(1, trees // 10)-th stage and the last, with the
    change from the previous reported stage; all computed inside the row."""
    n = len(model.trees)
    step = max(1, n // 10)
    stages = sorted(set(range(step, n + 1, step)) | {n})
    m = staged_margins(df, model, [key])
    picked = []
    for i, s in enumerate(stages):
        cur = F.element_at("margins", s)
        prev = F.element_at("margins", stages[i - 1]) if i > 0 else F.lit(0.0)
        picked.append(F.struct(F.lit(s).alias("stage"), cur.alias("margin"), (cur - prev).alias("delta")))
    out = m.select(key, F.inline(F.array(*picked)))
    p = 1 / (1 + F.exp(-F.col("margin"))) if prob else F.lit(None).cast("double")
    return out.select(key, "stage", "margin", "delta", p.alias("prob"))


def staged_loss(df: DataFrame, model: Ensemble, target: str, split: Column) -> DataFrame:
    y = clean(target)
    src = df.where(y.isNotNull()).select(y.alias("_y"), split.alias("split"), *model.features)
    m = staged_margins(src, model, ["_y", "split"])
    ex = m.select("_y", "split", F.posexplode("margins").alias("i", "margin"))
    err = F.col("_y") - F.col("margin")
    agg = ex.groupBy("split", (F.col("i") + 1).cast("int").alias("stage")).agg(
        F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"), F.var_pop("_y").alias("_var")
    )
    return agg.select("split", "stage", "mse", "mae",
                      F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("reduction"))


def split_profile(df: DataFrame, models: dict[str, Ensemble], target: str) -> DataFrame:
    spark = df.sparkSession
    y = clean(target)
    roots = []
    for m, e in models.items():
        root = e.trees[0].nodes.get(0)
        if root is not None and not root.is_leaf and root.feature and root.threshold is not None:
            roots.append((m, root.feature, float(root.threshold)))
    entries = [
        F.struct(F.lit(m).alias("model_id"), F.lit(f).alias("feature"), F.lit(t).alias("threshold"),
                 F.when(_x(f) <= t, "left").when(_x(f) > t, "right").alias("side"))
        for m, f, t in roots
    ]
    rows = df.where(y.isNotNull()).select(y.alias("_y"), F.inline(F.array(*entries))).where(F.col("side").isNotNull())
    agg = rows.groupBy("model_id", "side").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean"), F.stddev_pop("_y").alias("sd")
    )
    grid = spark.createDataFrame(
        [(m, s, f, t) for m, f, t in roots for s in ("left", "right")],
        "model_id string, side string, feature string, threshold double",
    )
    return grid.join(agg, ["model_id", "side"], "left").select(
        "model_id", "side", "feature", "threshold", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "mean", "sd"
    )


def split_thresholds(df: DataFrame, models: dict[str, Ensemble]) -> DataFrame:
    spark = df.sparkSession
    rows = [
        (m, nd.feature, float(nd.threshold))
        for m, e in models.items() for t in e.trees for nd in t.nodes.values()
        if not nd.is_leaf and nd.feature and nd.threshold is not None
    ]
    cuts = spark.createDataFrame(rows, "model_id string, feature string, threshold double").groupBy(
        "model_id", "feature", "threshold"
    ).agg(F.count(F.lit(1)).alias("uses"))
    feats = sorted({r[1] for r in rows})
    ranges = df.agg(*[F.min(_x(f)).alias(f"mn_{f}") for f in feats], *[F.max(_x(f)).alias(f"mx_{f}") for f in feats])
    ranges = ranges.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"mn_{f}").alias("mn"), F.col(f"mx_{f}").alias("mx"))
        for f in feats
    ])))
    return cuts.join(F.broadcast(ranges), "feature", "left").select(
        "model_id", "feature", "threshold", "uses",
        ((F.col("threshold") - F.col("mn")) / (F.col("mx") - F.col("mn") + F.lit(1e-9))).alias("position"),
    )
