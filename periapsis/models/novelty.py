"""Score approaches by how far they deviate from the joint distribution of brightness, size, speed and distance.

The model is a multivariate normal distribution over the four features, refitted with outliers
trimmed. It captures the correlation between size and brightness, so it also flags a row whose
values are typical individually but unusual in combination.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from periapsis.records import APPROACH_KEY

MAGNITUDE = "absolute_magnitude_h"
LOG_SCALED = (
    "estimated_diameter_max_meters",
    "relative_velocity_kmh",
    "miss_distance_km",
)
# Treat the loader's default 0 as missing. The log transform preserves sign, so negative values become outliers.
FEATURES = {MAGNITUDE: f"nullif({MAGNITUDE}, 0)"} | {
    name: f"signum(nullif({name}, 0)) * log1p(abs({name}))" for name in LOG_SCALED
}
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))
# Fraction of each variance added as regularization, so near-collinear features don't turn rounding into anomalies.
RIDGE_FRACTION = 1e-3
TRIM_THRESHOLD = 3.5
ANOMALY_THRESHOLD = 5.0


@dataclass(frozen=True)
class NoveltyModel:
    mean: np.ndarray
    covariance: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add `anomaly_score`, `features_used` and `main_feature`, the feature least consistent with the others.

        Each row is scored by its Mahalanobis distance over its non-missing features. The
        Wilson-Hilferty transform converts this to a standard normal score for any number of features.
        """
        indices = range(len(FEATURES))
        offsets = (
            f"{feature} - {mean!r}D"
            for feature, mean in zip(FEATURES.values(), self.mean.tolist())
        )
        bitmask = " + ".join(f"if(offset_{i} IS NULL, 0, {1 << i})" for i in indices)
        gradients = [
            " + ".join(f"inverse[{i}][{j}] * coalesce(offset_{j}, 0)" for j in indices)
            for i in indices
        ]
        squared_distance = " + ".join(
            f"pull_{i} * coalesce(offset_{i}, 0)" for i in indices
        )
        contributions = ", ".join(
            f"named_struct('misfit', try_divide(pull_{i} * pull_{i}, inverse[{i}][{i}]), 'name', '{name}')"
            for i, name in enumerate(FEATURES)
        )
        variance = "try_divide(2D, 9 * features_used)"
        score = f"(cbrt(try_divide({squared_distance}, features_used)) - 1 + {variance}) / sqrt({variance})"
        inverse = f"{_to_sql_literal(self._inverses())}[{bitmask}]"
        return (
            df.selectExpr(
                "*", *(f"{offset} AS offset_{i}" for i, offset in enumerate(offsets))
            )
            .selectExpr(
                "*", f"{inverse} AS inverse", f"bit_count({bitmask}) AS features_used"
            )
            .selectExpr(
                "*",
                *(f"{gradient} AS pull_{i}" for i, gradient in enumerate(gradients)),
            )
            .selectExpr(
                *df.columns,
                "features_used",
                f"coalesce({score}, 0) AS anomaly_score",
                f"if(features_used > 0, greatest({contributions}).name, NULL) AS main_feature",
            )
        )

    def _inverses(self) -> np.ndarray:
        """Return the zero-padded inverse covariance matrix of each feature subset, indexed by bitmask."""
        size = len(FEATURES)
        inverses = np.zeros((1 << size, size, size))
        for bitmask in range(1, 1 << size):
            present = [i for i in range(size) if bitmask >> i & 1]
            block = np.ix_(present, present)
            inverses[bitmask][block] = np.linalg.inv(self.covariance[block])
        return inverses


def fit(df: DataFrame, refits: int = 2) -> NoveltyModel:
    """Fit the model on rows that have all four features. Each fit runs one aggregation over four columns."""
    complete_df = df.select(*FEATURES).filter(
        " AND ".join([f"{MAGNITUDE} != 0", *(f"{n} > 0" for n in LOG_SCALED)])
    )
    model = _fit_model(complete_df, among="true")
    for _ in range(refits):
        model = _fit_model(
            model.score(complete_df), among=f"anomaly_score <= {TRIM_THRESHOLD}"
        )
    return model


def anomaly_scores(df: DataFrame) -> DataFrame:
    """Fit a model on `df` and return each row's approach key, features and anomaly score."""
    scored_df = fit(df).score(df.select(*APPROACH_KEY, *FEATURES))
    return scored_df.selectExpr(
        "*", f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomaly"
    )


def _fit_model(df: DataFrame, among: str) -> NoveltyModel:
    # Null out excluded rows instead of filtering: predicate pushdown would inline the whole score expression.
    values = df.selectExpr(
        f"if({among}, array({', '.join(FEATURES.values())}), NULL) AS x"
    )
    means_sql = ", ".join(f"coalesce(avg(x[{i}]), 0)" for i in range(len(FEATURES)))
    covariances_sql = ", ".join(
        f"coalesce(covar_pop(x[{i}], x[{j}]), 0)" for i, j in PAIRS
    )
    mean, covariances = values.selectExpr(
        f"array({means_sql})", f"array({covariances_sql})"
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    for (i, j), value in zip(PAIRS, covariances):
        covariance[i, j] = covariance[j, i] = value
    variances = covariance.diagonal()
    # Give constant features unit variance to keep the matrix invertible.
    return NoveltyModel(
        np.array(mean),
        covariance
        + np.diag(np.where(variances > 1e-12, RIDGE_FRACTION * variances, 1.0)),
    )


def _to_sql_literal(values: np.ndarray) -> str:
    return (
        f"array({', '.join(map(_to_sql_literal, values))})"
        if values.ndim
        else f"{float(values)!r}D"
    )
