"""Impute missing magnitudes from the relationship between size and brightness."""

from pyspark.sql import DataFrame

from periapsis.records import APPROACH_KEY

# The loader writes 0 for a missing magnitude.
IS_MISSING = "(absolute_magnitude_h IS NULL OR absolute_magnitude_h = 0)"
HAS_SIZE = "(estimated_diameter_min_meters > 0 AND estimated_diameter_min_meters <= estimated_diameter_max_meters)"
LOG_SIZE = "log10(estimated_diameter_max_meters)"


def impute_magnitudes(approaches: DataFrame) -> DataFrame:
    """Return the rows missing a magnitude, with an estimate from a linear regression of magnitude on log diameter.

    The estimate is null if the row has no valid diameter or the other rows are insufficient to fit the regression.
    """
    coefficients = approaches.filter(f"{HAS_SIZE} AND NOT {IS_MISSING}").selectExpr(
        f"""if(min(estimated_diameter_max_meters) < max(estimated_diameter_max_meters), named_struct(
            'intercept', regr_intercept(absolute_magnitude_h, {LOG_SIZE}),
            'slope', regr_slope(absolute_magnitude_h, {LOG_SIZE})
        ), NULL)"""
    )
    return (
        approaches.filter(IS_MISSING)
        .withColumn("line", coefficients.scalar())
        .selectExpr(
            *APPROACH_KEY,
            "absolute_magnitude_h",
            "estimated_diameter_max_meters",
            f"if({HAS_SIZE}, line.intercept + line.slope * {LOG_SIZE}, NULL) AS estimated_magnitude",
        )
    )
