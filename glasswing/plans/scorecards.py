"""Health scorecards of a training table, an image collection and a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.operators import health
from glasswing.operators import images as IM
from glasswing.operators import text as TX
from glasswing.operators.scorecard import issues, scorecard, sev
from glasswing.plans import housing as H
from glasswing.plans import images as IP
from glasswing.plans import text as TP
from glasswing.session import stored
from glasswing.sources.tables import read_table


def tabular_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    df = H.load(spark, root).cache()
    c = F.col
    parts = [
        issues(health.missing_values(df, H.COLUMNS[1:], H.NUMERIC), "missing_values", c("column"), c("severity"),
               c("pct"), 30.0, "impute or drop the column; over 30% missing is critical"),
        issues(health.target_summary(df, H.TARGET), "target_skew", F.lit(H.TARGET), c("severity"), c("skew"), 2.0,
               "consider a log transform of the target"),
        issues(health.low_variance(df, H.FEATURES), "low_variance", c("column"), c("severity"), c("var"), 0.01,
               "drop constant or near-constant features"),
        issues(health.correlated_pairs(df, H.FEATURES), "correlated_pair", F.concat_ws(" ~ ", "a", "b"),
               c("severity"), c("r"), 0.85, "drop or combine one of the pair"),
        issues(health.target_correlation(df, H.FEATURES, H.TARGET), "target_leakage", c("column"),
               F.when(c("leak"), "CRITICAL").otherwise("OK"), c("r"), 0.95, "check the feature for target leakage"),
        issues(health.size_adequacy(df, len(H.COLUMNS) - 2), "size", c("measure"), c("severity"), c("value"), None,
               "collect more rows or use fewer features"),
        issues(health.duplicate_rows(read_table(spark, root, "housing"), [x for x in H.COLUMNS if x != H.KEY]),
               "duplicate_rows", F.lit("all features"), c("severity"), c("pct"), 10.0, "remove repeated rows"),
        issues(health.zscore_outliers(df, H.FEATURES), "outliers", c("column"), c("severity"), c("n"), 3.5,
               "inspect extreme values; clip or use robust scaling"),
    ]
    return scorecard(parts)


def image_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    raw = IP.raw(spark, root)
    chw = stored(IM.to_chw(raw, IM.class_index(raw)), "images")
    c = F.col
    balance = health.class_balance(raw, "class_name")
    parts = [
        issues(balance.limit(1), "class_imbalance", F.lit("class_name"), c("severity"), c("ratio"), 3.0,
               "rebalance with weights or resampling"),
        issues(balance, "rows_per_class", c("class_name"), sev(c("n") < 100, c("n") < 500), c("n"), 500.0,
               "collect more images of this class or augment"),
        issues(IM.shapes(chw), "image_shape", F.concat_ws("x", "layout", "channels", "height", "width"),
               F.when(c("non_square") | c("small"), "WARNING").otherwise("OK"), c("n"), 32.0,
               "resize to a common square size of at least 32 pixels"),
        issues(IM.pixel_range(raw), "pixel_scale", c("verdict"), F.when(c("warn"), "WARNING").otherwise("OK"),
               c("max"), 1.01, "scale pixels to [0, 1] and normalise"),
        issues(IM.channel_stats(chw), "saturation", c("channel"), F.when(c("warn"), "WARNING").otherwise("OK"),
               c("saturated_pct"), 20.0, "check exposure; many values sit at the extremes"),
        # The fullest bin stands for the histogram: its grey level is the value.
        issues(IM.intensity_histogram(chw).orderBy(F.desc("n"), "bin").limit(1), "intensity", c("verdict"),
               F.when(c("verdict") != "ok", "WARNING").otherwise("OK"), (c("lo") + c("hi")) / 2, None,
               "check lighting and contrast of the collection"),
        issues(IM.near_duplicates(chw).limit(1), "near_duplicates", F.lit("images"),
               F.when(c("duplicates") > 0, "WARNING").otherwise("OK"), c("duplicates"), 0.0,
               "remove copies so they cannot leak between splits"),
    ]
    return scorecard(parts)


def text_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    samples = TP.samples(spark, root).cache()
    seqs = TX.encode(samples, TX.vocab_dict(TX.build_vocab(samples.where(F.col("split") == "train"), TP.VOCAB_SIZE)),
                     TP.KEY + ["split", "label"], TP.MAX_LEN).cache()
    c = F.col
    balance = health.class_balance(samples, "label", critical=5.0, warning=2.0)
    n = samples.agg(F.count(F.lit(1)).alias("n"))
    dups = health.duplicate_rows(seqs, ["ids"])
    lengths = TX.sequence_lengths(seqs)
    parts = [
        issues(balance.limit(1), "class_imbalance", F.lit("label"), c("severity"), c("ratio"), 2.0,
               "rebalance with class weights or resampling"),
        issues(n, "size", F.lit("rows"), sev(c("n") < 500, c("n") < 5000), c("n"), 5000.0,
               "collect more text or start from a pretrained model"),
        issues(dups, "duplicate_sequences", F.lit("ids"), F.when(c("duplicates") > 0, "WARNING").otherwise("OK"),
               c("pct"), 0.0, "remove repeated texts"),
        issues(lengths, "short_sequences", c("split"), F.when(c("warn_short"), "WARNING").otherwise("OK"),
               c("n_short"), 5.0, "drop or merge very short texts"),
        issues(lengths, "truncated_sequences", c("split"), F.when(c("warn_long"), "WARNING").otherwise("OK"),
               c("n_long"), None, "raise the maximum length"),
        issues(TX.padding_ratio(seqs), "padding", c("split"), F.when(c("warn"), "WARNING").otherwise("OK"),
               c("pct"), 50.0, "lower the maximum length or bucket by length"),
        issues(TX.vocab_coverage(seqs), "rare_ids", F.lit("vocabulary"), F.when(c("warn"), "WARNING").otherwise("OK"),
               c("hapax_pct"), 60.0, "shrink the vocabulary or use subword units"),
        issues(TX.zipf_slope(seqs), "zipf", F.lit("id frequencies"),
               F.when(c("is_zipfian") == F.lit(False), "WARNING").otherwise("OK"), c("slope"), -1.0,
               "check the tokeniser; frequencies do not follow a Zipf law"),
        issues(TX.token_fertility(samples), "fertility", F.lit("tokeniser"),
               F.when(c("flag") != "ok", "WARNING").otherwise("OK"), c("mean"), None,
               "adjust the tokeniser granularity"),
    ]
    return scorecard(parts)
