"""Classification and calibration metrics over scored rows.

Every function takes a *long* table with grouping columns, an integer ``label`` (1 =
fake) and a double probability ``p``, and returns one row per group (or per group and
bin / threshold). Each is a single partial-aggregated pass over the scored rows; any
follow-up step (cumulative sums, best-threshold pick) runs on the small aggregated
result, so the cost on the full table is one scan and one small shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Probability columns of the held-out score table and the model names they stand for.
MODEL_COLUMNS = {
    "logistic": "p_logistic",
    "sgd_log": "p_sgd_log",
    "linear_svc": "p_linear_svc",
    "text": "p_text",
    "meta": "p_meta",
}
CANDIDATES = ["logistic", "sgd_log", "linear_svc"]
# Candidates that only some training runs have.
OPTIONAL_COLUMNS = {"boosted_trees": "p_boosted_trees"}

# Nineteen F1 thresholds: numpy.linspace(0.05, 0.95, 19) as exact doubles.
SWEEP_THRESHOLDS = [
    0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.39999999999999997, 0.44999999999999996,
    0.49999999999999994, 0.5499999999999999, 0.6, 0.65, 0.7, 0.75, 0.7999999999999999,
    0.85, 0.9, 0.95,
]
# Blend weights numpy.linspace(0.7, 0.95, 11) and thresholds numpy.linspace(0.2, 0.8, 25).
GRID_ALPHAS = [
    0.7, 0.725, 0.75, 0.7749999999999999, 0.7999999999999999, 0.825, 0.85, 0.875,
    0.8999999999999999, 0.9249999999999999, 0.95,
]
GRID_THRESHOLDS = [
    0.2, 0.225, 0.25, 0.275, 0.30000000000000004, 0.32500000000000007, 0.35000000000000003,
    0.37500000000000006, 0.4, 0.42500000000000004, 0.45000000000000007, 0.4750000000000001,
    0.5, 0.5250000000000001, 0.55, 0.5750000000000001, 0.6000000000000001, 0.6250000000000001,
    0.6500000000000001, 0.675, 0.7000000000000002, 0.7250000000000001, 0.7500000000000002,
    0.7750000000000001, 0.8,
]
# Ten equal-width calibration bins: numpy.linspace(0.0, 1.0, 11) as exact doubles.
BIN_EDGES = [0.0, 0.1, 0.2, 0.30000000000000004, 0.4, 0.5, 0.6000000000000001,
             0.7000000000000001, 0.8, 0.9, 1.0]

BRIER_TARGET = 0.20
ECE_TARGET = 0.08


def unpivot_models(scores: DataFrame, models: dict[str, str] | None = None,
                   keep: Sequence[str] = ("split", "label")) -> DataFrame:
    """Wide score table -> one row per input row and model: keep..., model, p (no shuffle)."""
    models = models or MODEL_COLUMNS | {name: col for name, col in OPTIONAL_COLUMNS.items() if col in scores.columns}
    pairs = ", ".join(f"'{name}', `{col}`" for name, col in models.items())
    return scores.select(*keep, F.expr(f"stack({len(models)}, {pairs}) AS (model, p)"))


def _count_at_least(p: Column, cuts: Sequence[float]) -> Column:
    """Number of cut points c with p >= c (an exact bin index, no floor() rounding)."""
    return reduce(lambda a, b: a + b, [F.when(p >= F.lit(c), 1).otherwise(0) for c in cuts])


def confusion_counts(long: DataFrame, group: Sequence[str], threshold: float | Column = 0.5) -> DataFrame:
    """tn, fp, fn, tp per group; a row is predicted fake when p >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col("p") >= t
    pos = F.col("label") == 1
    return long.groupBy(*group).agg(
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(pred & pos).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def with_classification_metrics(conf: DataFrame) -> DataFrame:
    """Add precision, recall, f1, accuracy to a table of tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return conf.withColumns({
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "accuracy": _ratio(tp + tn, tp + tn + fp + fn),
    })


def brier_score(long: DataFrame, group: Sequence[str]) -> DataFrame:
    """Mean squared difference between probability and label."""
    return long.groupBy(*group).agg(F.avg(F.pow(F.col("p") - F.col("label"), 2)).alias("brier"))


def calibration_bin(p: Column) -> Column:
    """Bin 0..9 of the ten-bin table: e_i <= p < e_(i+1), with p = 1.0 in bin 9; null outside [0, 1]."""
    inside = (p >= F.lit(0.0)) & (p <= F.lit(1.0))
    return F.when(inside, _count_at_least(p, BIN_EDGES[1:10]))


def reliability_table(long: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows, observed fake rate (accuracy) and mean probability (confidence) per non-empty bin."""
    binned = long.withColumn("bin", calibration_bin(F.col("p")).cast("int")).where(F.col("bin").isNotNull())
    return binned.groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("label").cast("double")).alias("accuracy"),
        F.avg("p").alias("confidence"),
    )


def _ece_from_bins(long: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    binned = long.withColumn("bin", calibration_bin(F.col("p")))
    per_bin = binned.groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("label").cast("double")).alias("acc"),
        F.avg("p").alias("conf"),
    )
    w = Window.partitionBy(*group)
    per_bin = per_bin.withColumn("n_all", F.sum("rows").over(w))
    gap = F.when(F.col("bin").isNotNull(), F.col("rows") / F.col("n_all") * F.abs(F.col("acc") - F.col("conf")))
    return per_bin.groupBy(*group).agg(F.coalesce(F.sum(gap), F.lit(0.0)).alias(name))


def expected_calibration_error(long: DataFrame, group: Sequence[str]) -> DataFrame:
    """Ten-bin ECE for class 1 (= ece_10) and for class 0 (label 1 - y, probability 1.0 - p).

    Both classes come from one scan: each row is emitted twice by ``explode`` of two
    structs before the partial aggregate.
    """
    both = long.select(
        *group,
        F.explode(F.array(
            F.struct(F.lit(1).alias("cls"), F.col("label").alias("label"), F.col("p").alias("p")),
            F.struct(F.lit(0).alias("cls"), (F.lit(1) - F.col("label")).alias("label"),
                     (F.lit(1.0) - F.col("p")).alias("p")),
        )).alias("r"),
    ).select(*group, "r.cls", "r.label", "r.p")
    per_class = _ece_from_bins(both, [*group, "cls"], "ece")
    return per_class.groupBy(*group).agg(
        F.max(F.when(F.col("cls") == 1, F.col("ece"))).alias("ece_10"),
        F.max(F.when(F.col("cls") == 1, F.col("ece"))).alias("class_1_ece"),
        F.max(F.when(F.col("cls") == 0, F.col("ece"))).alias("class_0_ece"),
    )


def _score_counts(long: DataFrame, group: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct score (map-side combined)."""
    return long.groupBy(*group, "p").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )


def roc_auc_exact(long: DataFrame, group: Sequence[str], buckets: int = 65536) -> DataFrame:
    """Exact ROC AUC per group: P(score of a fake row > score of a genuine row), ties 1/2.

    Plan: (1) counts per distinct score; (2) negatives per fixed-width score bucket and
    their running total over buckets (at most ``buckets`` rows per group); (3) inside
    each bucket, a running sum over the distinct scores. No window ever spans a whole
    group of raw rows, so a large class never lands in a single task. Null when a
    group has only one class.
    """
    counts = _score_counts(long, group)
    bucket = F.least(F.greatest(F.floor(F.col("p") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    counts = counts.withColumn("bucket", bucket)
    per_bucket = counts.groupBy(*group, "bucket").agg(F.sum("neg").alias("bneg"))
    wb = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("neg_before_bucket", F.coalesce(F.sum("bneg").over(wb), F.lit(0)))
    ws = Window.partitionBy(*group, "bucket").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    scored = (counts.join(per_bucket.drop("bneg"), [*group, "bucket"])
              .withColumn("neg_below", F.col("neg_before_bucket") + F.coalesce(F.sum("neg").over(ws), F.lit(0))))
    wins = F.col("pos").cast("double") * (F.col("neg_below").cast("double") + 0.5 * F.col("neg"))
    agg = scored.groupBy(*group).agg(
        F.sum(wins).alias("wins"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("wins") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*group, auc.alias("roc_auc"))


def roc_auc_binned(long: DataFrame, group: Sequence[str], bins: int = 4096) -> DataFrame:
    """Approximate ROC AUC from a fixed-width score histogram (one pass, ``bins`` rows per group).

    Pairs falling in the same bin are counted as ties (1/2). ``error_bound`` is the most
    that can change: half the share of fake/genuine pairs that share a bin whose scores
    are not all equal. Bins holding a single distinct score are exact.
    """
    b = F.least(F.greatest(F.floor(F.col("p") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = long.groupBy(*group, b.alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
        F.min("p").alias("lo"), F.max("p").alias("hi"),
    )
    w = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    agg = hist.groupBy(*group).agg(
        F.sum(pos * (F.col("neg_below") + 0.5 * neg)).alias("wins"),
        F.sum(F.when(F.col("lo") < F.col("hi"), pos * neg).otherwise(0.0)).alias("mixed"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    pairs = F.col("P").cast("double") * F.col("N")
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(*group, F.when(ok, F.col("wins") / pairs).alias("roc_auc"),
                      F.when(ok, 0.5 * F.col("mixed") / pairs).alias("error_bound"))


def roc_auc_approx(long: DataFrame, group: Sequence[str], tolerance: float = 0.005, bins: int = 4096) -> DataFrame:
    """ROC AUC within ``tolerance`` of the exact value.

    The histogram answer is kept wherever its error bound is within the tolerance; the
    few groups above it (found from the small per-group result) are recomputed exactly.
    """
    approx = roc_auc_binned(long, group, bins).cache()
    loose = approx.where(F.col("error_bound") > tolerance).select(*group)
    if loose.limit(1).count() == 0:
        result = approx.select(*group, "roc_auc")
    else:
        exact = roc_auc_exact(long.join(F.broadcast(loose), list(group), "left_semi"), group)
        result = (approx.join(loose, list(group), "left_anti").select(*group, "roc_auc")
                  .unionByName(exact))
    return result


def f1_sweep(long: DataFrame, group: Sequence[str], thresholds: Sequence[float]) -> DataFrame:
    """tp, fp, fn and F1 per group and threshold (prediction p >= t) from one binned pass.

    Rows are binned by how many thresholds they reach; per-threshold counts are then
    reverse cumulative sums over at most len(thresholds)+1 bins per group.
    """
    idx = _count_at_least(F.col("p"), thresholds)
    hist = long.groupBy(*group, idx.alias("reach")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )
    cuts = F.array(*[F.struct(F.lit(k + 1).alias("k"), F.lit(float(t)).alias("threshold"))
                     for k, t in enumerate(thresholds)])
    expanded = hist.withColumn("c", F.explode(cuts))
    reached = F.col("reach") >= F.col("c.k")
    counts = expanded.groupBy(*group, F.col("c.threshold").alias("threshold")).agg(
        F.sum(F.when(reached, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(reached, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~reached, F.col("pos")).otherwise(0)).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumn("f1", _ratio(2 * tp, 2 * tp + fp + fn))


def mark_first_best(sweep: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """best = true for the first row (by ``order``) reaching the group's maximum f1."""
    spec = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    w = spec.orderBy(F.col("f1").desc(), *[F.col(c).asc() for c in order])
    return sweep.withColumn("best", F.row_number().over(w) == 1)


def threshold_sweep(long: DataFrame, group: Sequence[str], thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """F1 at each threshold with the lowest threshold reaching the best F1 marked."""
    return mark_first_best(f1_sweep(long, group, thresholds), group, ["threshold"])


def best_thresholds(long: DataFrame, group: Sequence[str], thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """One row per group: the chosen threshold and its F1."""
    return (threshold_sweep(long, group, thresholds).where("best")
            .select(*group, "threshold", "f1"))


def blend(text_p: Column, meta_p: Column, alpha: Column | float) -> Column:
    """alpha * text + (1 - alpha) * behaviour, in double."""
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    return a * text_p + (F.lit(1.0) - a) * meta_p


def alpha_threshold_grid(rows: DataFrame, alphas: Sequence[float] = GRID_ALPHAS,
                         thresholds: Sequence[float] = GRID_THRESHOLDS) -> DataFrame:
    """F1 for every blend weight and threshold; best marks the first maximum (alpha, then threshold)."""
    expanded = rows.select("label", "p_text", "p_meta",
                           F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha"))
    long = expanded.select("alpha", "label", blend(F.col("p_text"), F.col("p_meta"), F.col("alpha")).alias("p"))
    sweep = f1_sweep(long, ["alpha"], thresholds)
    return mark_first_best(sweep, [], ["alpha", "threshold"])
