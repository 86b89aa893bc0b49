"""Test distributed statistics, graph algorithms and sketches against in-memory reference implementations."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from periapsis.operators import anomalies, identity, percentiles, profiling, sketches
from tests.builders import collect_multiset, day, collect_dicts, make_df, make_record
from tests.measuring import measured
from tests.odd_tables import generate_edge_case_record


def test_percentiles_are_exact_after_multiple_refinement_passes(spark):
    rng = np.random.default_rng(0)
    groups = {
        "skewed": np.append(rng.lognormal(10, 1, 3000), [1e300, -1e300]),
        "tied": rng.integers(0, 3, 2000).astype(float),
        "tiny steps": np.repeat([0.0, 5e-324, 1e-323], 50),
        "single": np.array([7.0]),
        None: rng.normal(0, 1, 101),
    }
    rows = [
        {"series": name, "value": value}
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    probabilities = {"p0": 0.0, "p05": 0.05, "p50": 0.5, "p100": 1.0}
    values_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    actual = collect_dicts(
        percentiles.describe(
            values_df, ["series"], probabilities, sortable_values=20, buckets=16
        )
    )
    assert len(actual) == len(groups)
    for row in actual:
        expected = np.quantile(groups[row["series"]], list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12, abs=0
        )


def test_sigma_clipping_matches_numpy_reference(spark):
    series = {
        "long tail": [2.0**power for power in range(80)],
        "equal": [0.1] * 30,
        "on the bound": [1.0] * 9 + [11.0],
        "one outlier": [0.1] * 30 + [9.0],
        None: np.random.default_rng(0).lognormal(0, 1, 500).tolist(),
    }
    rows = [
        make_record(
            orbiting_body=body, relative_velocity_kmh=value, miss_distance_km=None
        )
        for body, values in series.items()
        for value in [*values, 0.0, -1.0]
    ]
    actual = collect_dicts(
        anomalies.sigma_clipped_baselines(make_df(spark, "observations", rows))
    )
    assert len(actual) == len(series)
    for row in actual:
        inliers = np.array(series[row["orbiting_body"]])
        iterations = 0
        while (
            iterations < 10
            and np.ptp(inliers) > 0
            and (
                outlier_mask := abs(inliers - inliers.mean()) > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~outlier_mask]
            iterations = iterations + 1
        expected = (
            len(series[row["orbiting_body"]]),
            len(inliers),
            iterations,
            inliers.mean(),
            inliers.std(),
        )
        assert tuple(row.values())[2:] == pytest.approx(expected), row


def test_identity_groups_match_connected_components(spark):
    rng = Random(0)
    shuffled_ids = [f"s{i}" for i in rng.sample(range(300), 300)]
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    edges += list(zip(shuffled_ids, shuffled_ids[1:] + shuffled_ids[:1]))
    edges += [(f"leaf{i}", "the hub") for i in range(300)]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)]
    edges += [("alone", None), (None, "named"), (None, None), ("self", "self")]

    components = {node: {node} for edge in edges for node in edge if node}
    for src, dst in edges:
        if src and dst:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    row_counts = Counter(src for src, _ in edges)
    expected = {
        (
            node,
            min(component),
            len(component),
            sum(map(row_counts.__getitem__, component)),
        )
        for node, component in components.items()
    }

    observations_df = make_df(
        spark,
        "observations",
        (make_record(neo_id=src, neo_reference_id=dst) for src, dst in edges),
    )
    actual_df = identity.identity_groups(observations_df)
    assert collect_multiset(actual_df, *actual_df.columns) == Counter(expected)


def test_constant_baseline_flags_no_anomalies(spark):
    rows = [
        make_record(observation_date=day(offset), relative_velocity_kmh=0.1)
        for offset in range(9)
    ]
    rows += [make_record(observation_date=day(9))] * 50
    assert collect_multiset(
        anomalies.daily_anomalies(make_df(spark, "observations", rows)), "is_anomaly"
    ) == {(False,): 30}


def test_daily_quantiles_are_within_rank_error(spark):
    rng = Random(0)
    rows = [generate_edge_case_record(rng) for _ in range(300)]
    for offset, count in enumerate([1, 2, 3, 19, 20, 21, 40, 101, 60_000], 100):
        rows += [
            make_record(
                observation_date=day(offset), miss_distance_km=rng.expovariate(1)
            )
            for _ in range(count)
        ]
    values_by_group = {}
    for row in rows:
        for name in sketches.QUANTILE_MEASUREMENTS:
            if (row[name] or 0) > 0:
                values_by_group.setdefault((row["observation_date"], name), []).append(
                    row[name]
                )

    actual = collect_dicts(
        sketches.daily_quantiles(make_df(spark, "observations", rows).repartition(5))
    )
    assert len(actual) == len(values_by_group)
    for row in actual:
        group_values = np.array(
            values_by_group[row["observation_date"], row["measurement"]]
        )
        assert row["value_count"] == len(group_values)
        for name, probability in sketches.QUANTILES.items():
            assert row[name] in group_values
            assert (
                np.mean(group_values < row[name]) <= probability + 0.01
                and np.mean(group_values <= row[name]) >= probability - 0.01
            )


def test_frequent_objects_finds_heavy_hitters(spark):
    total_rows = 500_000
    counts = {
        "a third": total_rows // 3,
        "": total_rows // 500,
        "just too rare": total_rows // 1000 - 1,
    }
    ids = [neo_id for neo_id, count in counts.items() for _ in range(count)]
    ids += [str(i) for i in range(total_rows - len(ids))] + [None] * 5000
    Random(0).shuffle(ids)
    actual = collect_dicts(
        sketches.frequent_objects(
            spark.createDataFrame(pa.table({"neo_id": ids})).repartition(6)
        )
    )
    assert {row["neo_id"] for row in actual} == {"a third", ""}
    for row in actual:
        assert row["total_rows"] == total_rows
        assert abs(row["estimated_rows"] - counts[row["neo_id"]]) <= total_rows / 1000


def test_high_cardinality_sketches_merge_across_dates(spark):
    observations_df = spark.range(700_000).selectExpr(
        "string(id DIV 3) AS neo_id",
        "DATE '2025-10-06' + int(id DIV 100000) AS observation_date",
        "id < 30000 AS is_potentially_hazardous",
    )
    actual = collect_dicts(
        sketches.period_rollup(sketches.daily_sketches(observations_df))
    )
    assert len(actual) == 3
    for row in actual:
        assert (row["unique_neos"], row["hazardous_neos"]) == pytest.approx(
            (700_000 / 3, 10_000), rel=0.05
        )


def test_distinct_count_parallelism_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 100)
    rows = [
        make_record(neo_id=str(i % 700), miss_distance_km=float(i))
        for i in range(3_000)
    ]
    with measured(spark) as metrics:
        profile_df = profiling.column_profile(make_df(spark, "observations", rows))
        counts = dict(profile_df.select("column_name", "distinct_count").collect())
    assert (counts["neo_id"], counts["miss_distance_km"], counts["orbiting_body"]) == (
        700,
        3_000,
        1,
    )
    assert metrics["tasks"] >= 3 * 30
