"""Predict which objects are potentially hazardous from their brightness, size, speed and distance."""

from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periapsis.records import DATE_COLUMN, HAS_OBJECT_AND_DATE

# Per-object aggregate expressions. The logarithm of a non-positive measurement is null.
FEATURES = {
    "magnitude": "avg(nullif(absolute_magnitude_h, 0))",
    "log_diameter": "avg(log10(estimated_diameter_max_meters))",
    "log_speed": "avg(log10(relative_velocity_kmh))",
    "log_closest": "min(log10(miss_distance_km))",
}
# Keeps the coefficients finite when the classes are separable or size and brightness are collinear.
REGULARISATION = 1e-3
CLIP_SIGMAS = 3.0
# Floating-point sums vary in their last bits with task order, so scores are rounded for reproducibility.
SCORE_DIGITS = 8

Scales = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class HazardModel:
    """A logistic regression on the standardised features and their squares."""

    scales: Scales
    weights: list[float]
    intercept: float
    training_objects: int

    def score(self, features: DataFrame) -> DataFrame:
        """Predict the hazard probability for each row from `build_object_features`."""
        margin = sum(
            (
                weight * term
                for weight, term in zip(self.weights, _polynomial_terms(self.scales))
            ),
            F.lit(self.intercept),
        )
        probability = F.round(1 / (1 + F.exp(-margin)), SCORE_DIGITS)
        scored = features.select(
            "neo_id", "label", probability.alias("hazard_probability")
        )
        return scored.selectExpr("*", "hazard_probability >= 0.5 AS predicted")


def build_object_features(approaches: DataFrame) -> DataFrame:
    """Return each object's first date, features and `label` (true if ever flagged, null if the flag is always null)."""
    return (
        approaches.filter(HAS_OBJECT_AND_DATE)
        .groupBy("neo_id")
        .agg(
            F.min(DATE_COLUMN).alias("first_date"),
            F.bool_or("is_potentially_hazardous").alias("label"),
            *(
                F.expr(feature_sql).alias(name)
                for name, feature_sql in FEATURES.items()
            ),
        )
    )


def train(features: DataFrame) -> HazardModel:
    """Fit a model on the labelled rows. Fall back to the base rate if a class is missing or no feature varies."""
    labelled = features.filter("label IS NOT NULL")
    stats = labelled.selectExpr(
        "count(*) AS objects",
        "count_if(label) AS hazardous",
        "ln((count_if(label) + 1) / (count_if(NOT label) + 1)) AS base_odds",
        *(
            f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation) AS {name}"
            for name in FEATURES
        ),
    ).first()
    scales = {name: tuple(stats[name]) for name in FEATURES if stats[name].deviation}
    if not scales or stats.hazardous in (0, stats.objects):
        return HazardModel({}, [], stats.base_odds, stats.objects)

    # Iteratively reweighted least squares needs about ten passes over the data, whereas gradient methods need dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, tol=1e-4
    ).fit(
        labelled.select(
            F.col("label").cast("double"),
            array_to_vector(F.array(*_polynomial_terms(scales))).alias("features"),
        )
    )
    return HazardModel(
        scales, model.coefficients.toArray().tolist(), model.intercept, stats.objects
    )


def roc_area(scores: DataFrame) -> float | None:
    """Return the ROC AUC of the labelled scores, or None if either class is missing."""
    labelled = scores.filter("label IS NOT NULL").selectExpr(
        "cast(label AS double)", "hazard_probability"
    )
    if not labelled.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="hazard_probability"
    ).evaluate(labelled)


def _polynomial_terms(scales: Scales) -> list[Column]:
    """Return the clipped feature z-scores followed by their squares. Missing values are imputed with the mean."""
    z_scores = [
        F.expr(
            f"least(greatest(coalesce(({name} - {mean!r}D) / {stddev!r}D, 0), -{CLIP_SIGMAS}), {CLIP_SIGMAS})"
        )
        for name, (mean, stddev) in scales.items()
    ]
    return z_scores + [term * term for term in z_scores]
