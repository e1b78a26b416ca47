"""User-defined batch models run over applicant batches with ``mapInPandas``.

A batch model is any object with ``predict(pandas.DataFrame) -> pandas.DataFrame``
(several output columns allowed) and a Spark schema for its output. Spark
streams each partition to a Python worker in Arrow batches; the model object
is pickled into the task once, so its context (weights, lookup tables) must be
small. Columns are selected before the call, since ``mapInPandas`` blocks
column pruning below it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lendwatch import schema as S


def ship_by_value(*modules) -> None:
    """Send these modules' code with the pickled task instead of importing it
    on the workers, so executors need no installed copy of the package."""
    for m in modules:
        cloudpickle.register_pickle_by_value(m)


def run_batch_model(df: DataFrame, model, input_columns: list[str], output_schema: T.StructType) -> DataFrame:
    """Apply ``model.predict`` to every Arrow batch of the selected columns."""
    ship_by_value(sys.modules[__name__], S, sys.modules[type(model).__module__])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield model.predict(pdf)

    return df.select(*input_columns).mapInPandas(apply, schema=output_schema)


@dataclass(frozen=True)
class ScreeningModel:
    """Example multi-step batch model: fill form defaults, clip to the form's
    ranges, score with a scorecard, then decide and tier. Outputs the filled
    count, probability, decision and tier per applicant."""

    intercept: float
    terms: tuple[tuple[str, float, float], ...]
    threshold: float = S.DECISION_THRESHOLD

    OUTPUT = T.StructType(
        [
            T.StructField("applicant_id", T.StringType()),
            T.StructField("n_filled", T.IntegerType()),
            T.StructField("prob_default", T.DoubleType()),
            T.StructField("decision", T.StringType()),
            T.StructField("tier", T.StringType()),
        ]
    )

    def predict(self, pdf: pd.DataFrame) -> pd.DataFrame:
        n_filled = np.zeros(len(pdf), dtype=np.int32)
        values = {}
        for f in S.FEATURES_TABLE_ORDER:
            x = pd.to_numeric(pdf[f], errors="coerce").astype("float64").to_numpy()
            missing = np.isnan(x)
            n_filled += missing.astype(np.int32)
            x = np.where(missing, float(S.FORM_DEFAULTS[f]), x)
            lo, hi = S.FEATURE_RANGES[f]
            values[f] = np.clip(x, lo, hi)
        z = np.full(len(pdf), self.intercept, dtype="float64")
        for f, w, c in self.terms:
            z = z + w * (values[f] - c)
        p = 1.0 / (1.0 + np.exp(-z))
        decision = np.where(p > self.threshold, "DECLINE", "APPROVE")
        edges = np.array(S.TIER_EDGES)
        tier = np.array(S.SCREEN_TIER_LABELS, dtype=object)[np.searchsorted(edges, p, side="left")]
        return pd.DataFrame(
            {
                "applicant_id": pdf["applicant_id"].to_numpy(),
                "n_filled": n_filled,
                "prob_default": p,
                "decision": decision,
                "tier": tier,
            }
        )
