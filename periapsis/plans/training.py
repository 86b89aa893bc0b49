"""Train the hazard model and record its evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.models import hazard
from periapsis.sources.scratch import materialize
from periapsis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def score_new_objects(
    warehouse: Warehouse, observations_df: DataFrame, first_new_date: date
) -> DataFrame:
    """Train on objects first seen before `first_new_date` and score the rest, which are held out from training.

    Evaluation metrics for the scored objects are appended to `model_reports`.
    """
    features_df = materialize(hazard.build_object_features(observations_df))
    is_new = F.col("first_date") >= first_new_date
    model = hazard.train(features_df.filter(~is_new))
    scores_df = model.score(features_df.filter(is_new))

    roc_auc = hazard.roc_area(scores_df)
    log.info(
        "Hazard model trained on %d objects; area under the ROC curve: %s",
        model.training_objects,
        roc_auc,
    )
    warehouse.model_reports.append(
        scores_df.agg(
            F.lit("hazard").alias("model"),
            F.current_timestamp().alias("trained_at"),
            F.lit(model.training_objects).alias("training_objects"),
            F.count("*").alias("scored_objects"),
            F.lit(roc_auc).alias("roc_area"),
        )
    )
    return scores_df
