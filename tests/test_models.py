"""Test models on unseen data and on degenerate training data."""

from random import Random

import numpy as np
import pytest

from periapsis.models import magnitudes, novelty
from periapsis.plans import training
from periapsis.queries import estimates
from tests.builders import collect_multiset, day, collect_dicts, make_df, make_record
from tests.odd_tables import generate_edge_case_record


def generate_realistic_records(count):
    """Yield records in which diameter and hazard label are both correlated with brightness."""
    rng = Random(0)
    for i in range(count):
        magnitude = rng.gauss(23, 2)
        yield make_record(
            neo_id=str(i),
            observation_date=day(rng.randrange(2)),
            absolute_magnitude_h=magnitude,
            estimated_diameter_max_meters=3e6
            * 10 ** (-magnitude / 5)
            * rng.lognormvariate(0, 0.05),
            relative_velocity_kmh=rng.lognormvariate(10.5, 0.4),
            miss_distance_km=rng.lognormvariate(17, 1),
            is_potentially_hazardous=magnitude + rng.gauss(0, 0.5) < 22,
        )


def roc_area(scores):
    positive_scores, negative_scores = (
        [row["hazard_probability"] for row in scores if row["label"] is label]
        for label in (True, False)
    )
    return (
        np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores))) / 2 + 0.5
    )


def test_hazard_prediction_meets_auc_threshold_and_is_deterministic(spark, data_root):
    first_run, second_run = (
        collect_dicts(estimates.hazard_prediction(spark, str(data_root / "sf0.01")))
        for _ in range(2)
    )
    assert roc_area(first_run) >= 0.85
    assert collect_multiset(
        first_run, "neo_id", "hazard_probability"
    ) == collect_multiset(second_run, "neo_id", "hazard_probability")


def test_holdout_labels_do_not_leak_into_predictions(spark, warehouse):
    rows = list(generate_realistic_records(400))
    masked_rows = [
        (
            row | {"is_potentially_hazardous": None}
            if row["observation_date"] == day(1)
            else row
        )
        for row in rows
    ]
    scores, masked_scores = (
        collect_dicts(
            training.score_new_objects(
                warehouse, make_df(spark, "observations", input_rows), day(1)
            )
        )
        for input_rows in (rows, masked_rows)
    )
    assert collect_multiset(scores, "neo_id", "hazard_probability") == collect_multiset(
        masked_scores, "neo_id", "hazard_probability"
    )
    reported_aucs = [
        row["roc_area"]
        for row in collect_dicts(warehouse.model_reports.read().orderBy("trained_at"))
    ]
    assert reported_aucs == [pytest.approx(roc_area(scores), abs=0.005), None]
    assert reported_aucs[0] > 0.9


@pytest.mark.parametrize("known", [0, 1, 2, 200])
def test_scores_all_new_objects_despite_missing_features(spark, warehouse, known):
    rng = Random(known)
    rows = [
        generate_edge_case_record(rng)
        | {"neo_id": f"new{i}", "observation_date": day(9)}
        for i in range(60)
    ]
    for i, row in enumerate(generate_realistic_records(known)):
        rows.append(row | {"is_potentially_hazardous": i == 0})
    scores = collect_dicts(
        training.score_new_objects(
            warehouse, make_df(spark, "observations", rows), day(9)
        )
    )
    assert len(scores) == 60
    for row in scores:
        assert 0 <= row["hazard_probability"] <= 1
        assert row["predicted"] == (row["hazard_probability"] >= 0.5)


def test_injected_anomalies_score_highest(spark):
    rows = list(generate_realistic_records(2000))
    base_record = make_record(
        absolute_magnitude_h=23.0,
        estimated_diameter_max_meters=75.0,
        miss_distance_km=2e7,
    )
    injected_anomalies = {
        "too big for its brightness": {"estimated_diameter_max_meters": 200.0},
        "negative speed": {"relative_velocity_kmh": -40_000.0},
        "metres for kilometres": {
            "miss_distance_km": 9e10,
            "absolute_magnitude_h": None,
        },
    }
    zero_features = dict.fromkeys(novelty.FEATURES, 0.0)
    rows += [
        base_record | overrides | {"neo_id": neo_id}
        for neo_id, overrides in (injected_anomalies | {"blank": zero_features}).items()
    ]
    scores = {
        row["neo_id"]: row
        for row in collect_dicts(
            novelty.anomaly_scores(make_df(spark, "observations", rows))
        )
    }
    assert len(scores) == len(rows)
    assert {neo_id for neo_id, row in scores.items() if row["is_anomaly"]} == set(
        injected_anomalies
    )
    assert scores["negative speed"]["main_feature"] == "relative_velocity_kmh"
    assert (scores["blank"]["features_used"], scores["blank"]["anomaly_score"]) == (
        0,
        0,
    )
    inlier_scores = [
        row["anomaly_score"] for neo_id, row in scores.items() if neo_id.isdigit()
    ]
    assert (np.mean(inlier_scores), np.std(inlier_scores)) == pytest.approx(
        (0, 1), abs=0.25
    )


def test_anomaly_scores_are_finite_for_edge_case_rows(spark):
    rng = Random(0)
    scores = collect_dicts(
        novelty.anomaly_scores(
            make_df(
                spark,
                "observations",
                (generate_edge_case_record(rng) for _ in range(300)),
            )
        )
    )
    assert np.isfinite([row["anomaly_score"] for row in scores]).sum() == 300


def test_imputed_magnitude_is_null_with_one_distinct_diameter(spark):
    rows = [
        make_record(),
        make_record(absolute_magnitude_h=20.0),
        make_record(absolute_magnitude_h=0.0),
    ]
    assert collect_multiset(
        magnitudes.impute_magnitudes(make_df(spark, "observations", rows)),
        "estimated_magnitude",
    ) == {(None,): 1}
