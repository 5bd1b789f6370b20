"""Calibrate the scoring parameters against observed risk per zone.

For a fixed stay threshold and exponent, the score is linear in the three class weights. Spark
aggregates the normal equations over zones for every parameter combination, which reduces each fit
to a 3x3 least-squares problem. Combinations are compared on held-out zones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.operators.scores import compute_sweep_weights
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import MAX_SCORE, RatioRules, ScoreRules

CLASSES = ("outdoor", "commercial", "house")
_PARAM_COLUMNS = ["min_reports", "exponent", "per_user"]
_FIT_SCHEMA = pa.schema(
    zip(
        [*_PARAM_COLUMNS, "weights"],
        [pa.int32(), pa.float64(), pa.bool_(), pa.list_(pa.float64())],
    )
)


def calibrate(
    reports: DataFrame,
    areas: DataFrame,
    risk: DataFrame,
    thresholds: Sequence[int] = (2, 3, 4, 6),
    exponents: Sequence[float] = (0.1, 0.25, 0.5, 1.0),
) -> DataFrame:
    """Return the fitted non-negative class weights and errors for each parameter combination.

    ``areas`` is the output of ``zone_ratios``, and ``risk`` has a ``zone_id`` and a ``risk`` in any
    unit. Risk is rescaled so that the highest-risk zone gets ``MAX_SCORE``, which keeps the fitted
    scores comparable with the cap and the alert threshold. Errors are RMSE on that scale.
    ``is_best`` flags the recommended row, which has the lowest ``held_out_error``, and
    ``default_error`` is the baseline error of the default parameters on the same zones.
    """
    max_risk = risk.agg(F.max("risk")).first()[0]
    risk = risk.withColumn(
        "risk", F.col("risk") * (MAX_SCORE / (max_risk or MAX_SCORE))
    )
    defaults = ScoreRules()
    thresholds = [*thresholds, defaults.min_reports]
    exponents = [*exponents, defaults.exponent]
    total_area = " + ".join(f"double({name}_area)" for name in CLASSES)
    terms = ", ".join(
        f"hundredths / 100 * {name}_area / ({total_area})" for name in CLASSES
    )
    samples = materialize(
        compute_sweep_weights(reports, thresholds, exponents)
        .join(areas.filter(f"{total_area} > 0"), "zone_id")
        .join(risk.filter("risk IS NOT NULL"), "zone_id")
        .selectExpr(
            *_PARAM_COLUMNS,
            f"array({terms}) AS terms",
            "risk",
            "pmod(hash(zone_id), 5) = 0 AS held_out",
        )
    )
    indexes = range(len(CLASSES))
    xtx_sql = ", ".join(
        f"sum(terms[{i}] * terms[{j}])" for i, j in product(indexes, indexes)
    )
    xty_sql = ", ".join(f"sum(terms[{i}] * risk)" for i in indexes)
    moments = (
        samples.filter("NOT held_out")
        .groupBy(*_PARAM_COLUMNS)
        .agg(
            F.expr(f"array({xtx_sql}) AS products"),
            F.expr(f"array({xty_sql}) AS targets"),
        )
    )
    # Safe to collect: there is only one row per parameter combination.
    fits = [
        {**row.asDict(), "weights": _fit_nnls(row.products, row.targets)}
        for row in moments.collect()
    ]
    weights = reports.sparkSession.createDataFrame(
        pa.Table.from_pylist(fits, _FIT_SCHEMA)
    )
    squared_error = _squared_error([f"weights[{i}]" for i in indexes])
    errors = materialize(
        samples.join(F.broadcast(weights), _PARAM_COLUMNS)
        .groupBy(
            *_PARAM_COLUMNS,
            *(F.expr(f"weights[{i}] AS {CLASSES[i]}_weight") for i in indexes),
        )
        .agg(
            F.expr("count(*) AS zones"),
            F.expr(
                f"sqrt(avg({squared_error}) FILTER (WHERE NOT held_out)) AS training_error"
            ),
            F.expr(
                f"sqrt(avg({squared_error}) FILTER (WHERE held_out)) AS held_out_error"
            ),
            F.expr("stddev_pop(risk) FILTER (WHERE held_out) AS held_out_spread"),
        )
    )
    ranked = errors.orderBy(
        F.asc_nulls_last("held_out_error"), "training_error", *_PARAM_COLUMNS
    )
    is_best = (
        F.struct(*_PARAM_COLUMNS)
        == ranked.limit(1).select(F.struct(*_PARAM_COLUMNS)).scalar()
    )
    return errors.withColumns(
        {"default_error": _compute_baseline_error(samples).scalar(), "is_best": is_best}
    )


def _compute_baseline_error(samples: DataFrame) -> DataFrame:
    """Return a single row with the RMSE of the default parameters on the held-out zones."""
    default_filters = (
        f"{name} = {getattr(ScoreRules(), name)}" for name in _PARAM_COLUMNS
    )
    weights = [f"{getattr(RatioRules(), f'{name}_weight')}D" for name in CLASSES]
    held_out = samples.filter(" AND ".join(["held_out", *default_filters]))
    return held_out.selectExpr(f"sqrt(avg({_squared_error(weights)}))")


def _squared_error(weights: Sequence[str]) -> str:
    score = " + ".join(f"terms[{i}] * {weight}" for i, weight in enumerate(weights))
    return f"pow({score} - risk, 2)"


def _fit_nnls(xtx_values: list[float], xty_values: list[float]) -> list[float]:
    """Solve non-negative least squares by enumerating every subset of non-zero weights."""
    xty = np.array(xty_values)
    gram = np.array(xtx_values).reshape(len(xty), -1)
    feasible = []
    for mask in map(np.array, product((0.0, 1.0), repeat=len(xty))):
        weights = mask * np.linalg.lstsq(gram * np.outer(mask, mask), xty * mask)[0]
        if (weights >= 0).all():
            feasible.append(weights)
    return (min(feasible, key=lambda w: w @ gram @ w - 2 * w @ xty) + 0.0).tolist()
