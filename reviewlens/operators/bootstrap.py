"""Bootstrap spread of classification and calibration metrics.

Scored rows are first counted in cells of almost equal probability, so the work of a resample depends on
the number of cells and not on the number of rows. Drawing as many rows as there are, with replacement,
is then one multinomial draw over the cells. Resamples are dealt over the tasks in blocks.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.metrics import calibration_bin

METRICS = ("precision", "recall", "f1", "accuracy", "roc_auc", "brier", "ece_10")
#: Resamples that are drawn together.
BLOCK = 100


def score_cells(long: DataFrame, buckets: int = 4096) -> DataFrame:
    """Rows per model and cell of ``long`` (model, label, p, threshold), with the sums that the metrics need.

    Rows of a cell share label, verdict and calibration bin, and their probabilities differ by less than
    1 / ``buckets``. Sums are decimals, so they don't depend on the order of the rows.
    """
    p = F.col("p")
    exact = lambda value: F.sum(value.cast("decimal(20,17)")).cast("double")
    return long.groupBy(
        "model", F.floor(p * buckets).alias("bucket"), F.coalesce(calibration_bin(p), F.lit(-1)).alias("bin"),
        (p >= F.col("threshold")).alias("fake"), (F.col("label") == 1).alias("is_fake"),
    ).agg(F.count(F.lit(1)).alias("rows"), exact(p).alias("p"), exact(F.pow(p - F.col("label"), 2)).alias("error"))


def _ratio(part: np.ndarray, whole: np.ndarray, empty: float = 0.0) -> np.ndarray:
    return np.divide(part, whole, out=np.full(len(part), empty), where=whole > 0)


def cell_metrics(cells: pd.DataFrame, drawn: np.ndarray) -> dict[str, np.ndarray]:
    """The metrics of every row of ``drawn``, which says how often each cell's rows are drawn.

    ``cells`` are in the order of their probabilities.
    """
    rows, total = cells["rows"].to_numpy(), drawn.sum(1).astype(float)
    fake, is_fake = cells["fake"].to_numpy(), cells["is_fake"].to_numpy()
    count = lambda which: drawn[:, which].sum(1).astype(float)
    tp, fp, fn = count(fake & is_fake), count(fake & ~is_fake), count(~fake & is_fake)
    places = cells[["bucket", "bin", "fake"]].to_numpy(dtype=np.int64)
    first = np.flatnonzero(np.append(True, (places[1:] != places[:-1]).any(1)))
    pos = np.add.reduceat(drawn * is_fake, first, axis=1).astype(float)
    neg = np.add.reduceat(drawn * ~is_fake, first, axis=1).astype(float)
    wins = (pos * (np.cumsum(neg, 1) - neg / 2)).sum(1)
    gap = drawn * (is_fake - cells["p"].to_numpy() / rows)
    bins = cells["bin"].to_numpy()
    return {"precision": _ratio(tp, tp + fp), "recall": _ratio(tp, tp + fn), "f1": _ratio(2 * tp, 2 * tp + fp + fn),
            "accuracy": 1 - (fp + fn) / total, "roc_auc": _ratio(wins, pos.sum(1) * neg.sum(1), np.nan),
            "brier": drawn @ (cells["error"].to_numpy() / rows) / total,
            "ece_10": sum(np.abs(gap[:, bins == b].sum(1)) for b in range(10)) / total}


def metric_spread(long: DataFrame, resamples: int = 2000, seed: int = 42, level: float = 0.95) -> DataFrame:
    """model, metric, low, high: how far the metrics of resamples lie from those of all rows.

    ``low`` and ``high`` bound the middle ``level`` of the differences; null where no resample has both
    classes. The same ``seed`` gives the same rows.
    """
    def resample(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["bucket", "bin", "fake", "is_fake"], ignore_index=True)
        model, block, rows = cells["model"][0], int(cells["block"][0]), cells["rows"].to_numpy()
        random = np.random.default_rng([seed, crc32(model.encode()), block])
        drawn = random.multinomial(rows.sum(), rows / rows.sum(), min(BLOCK, resamples - block * BLOCK))
        whole, found = cell_metrics(cells, rows[None, :]), cell_metrics(cells, drawn)
        return pd.concat([pd.DataFrame({"model": model, "metric": m, "shift": found[m] - whole[m]}) for m in METRICS])

    blocks = F.explode(F.sequence(F.lit(0), F.lit((resamples - 1) // BLOCK))).alias("block")
    shifts = score_cells(long).select("*", blocks).groupBy("model", "block").applyInPandas(
        resample, "model string, metric string, shift double")
    tail = (1 - level) / 2
    return shifts.where(~F.isnan("shift")).groupBy("model", "metric").agg(
        F.percentile("shift", F.lit(tail)).alias("low"), F.percentile("shift", F.lit(1 - tail)).alias("high"))
