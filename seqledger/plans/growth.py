"""How fast lineages gain or lose ground: a logistic curve fitted to each one's weekly share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions import paths

FITTED = "lineage string, samples long, growth double, std_error double"
MAX_STEPS = 200


def _log_likelihood(score: np.ndarray, with_lineage: np.ndarray, called: np.ndarray) -> float:
    return float((with_lineage * score - called * np.logaddexp(0, score)).sum())


def fit_growth(week: np.ndarray, with_lineage: np.ndarray, called: np.ndarray) -> tuple[float | None, float | None]:
    """Slope per week of the log-odds that maximises the binomial likelihood, and its standard
    error from the inverse information matrix.

    There is no single finite maximum if one week divides those with the lineage from those
    without it; both are then None. Otherwise Newton steps, halved until the likelihood does not
    fall, reach it from anywhere."""
    having, lacking = week[with_lineage > 0], week[with_lineage < called]
    if not len(having) or not len(lacking) or having.max() <= lacking.min() or lacking.max() <= having.min():
        return None, None
    x = np.stack([np.ones(len(week)), week - (week * called).sum() / called.sum()])
    share = with_lineage.sum() / called.sum()
    curve = np.array([np.log(share / (1 - share)), 0.0])
    now = _log_likelihood(curve @ x, with_lineage, called)
    for _ in range(MAX_STEPS):
        chance = 1 / (1 + np.exp(-(curve @ x)))
        information = (x * (called * chance * (1 - chance))) @ x.T
        step = np.linalg.solve(information, x @ (with_lineage - called * chance))
        reached = _log_likelihood((curve + step) @ x, with_lineage, called)
        while reached < now - 1e-12 * abs(now):
            step /= 2
            reached = _log_likelihood((curve + step) @ x, with_lineage, called)
        curve, now = curve + step, reached
        if np.abs(step).max() <= 1e-12 * max(1.0, np.abs(curve).max()):
            break
    return float(curve[1]), float(np.sqrt(np.linalg.inv(information)[1, 1]))


def lineage_growth(calls: DataFrame) -> DataFrame:
    """Growth of every lineage against all others, per calendar week, with its standard error.

    In each week a lineage has some of the distinct samples called. ``calls`` has ``grouping``
    (which holds the date), ``SAMPLE_ID`` and ``lineage``; calls without a date are left out.
    ``samples`` is the sum over weeks. The fits run side by side; each needs one number per week,
    and the weekly totals, one row per calendar week, go to all of them."""
    monday = F.date_trunc("week", paths.grouping_date(F.col("grouping"))).cast("date")
    weekly = calls.withColumn("week", F.floor(F.date_diff(monday, F.lit("1970-01-05").cast("date")) / 7)).where("week is not null")
    totals = weekly.groupBy("week").agg(F.count_distinct("SAMPLE_ID").alias("called")).orderBy("week").toPandas()
    weeks, called = totals["week"].to_numpy(np.int64), totals["called"].to_numpy(np.float64)
    own = weekly.groupBy("lineage", "week").agg(F.count_distinct("SAMPLE_ID").alias("samples")).groupBy("lineage").agg(
        F.sum("samples").alias("samples"), F.collect_list("week").alias("weeks"), F.collect_list("samples").alias("counts"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = []
            for seen, counts in zip(batch["weeks"], batch["counts"], strict=True):
                with_lineage = np.zeros(len(weeks))
                with_lineage[np.searchsorted(weeks, seen)] = counts
                fits.append(fit_growth(weeks.astype(np.float64), with_lineage, called))
            slopes = pd.DataFrame(fits, columns=["growth", "std_error"], dtype="object")
            yield pd.concat([batch[["lineage", "samples"]].reset_index(drop=True), slopes], axis=1)

    return own.mapInPandas(fit, FITTED)
