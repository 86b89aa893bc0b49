"""Test physical plans for pruning, pushdown, shuffles and skew handling."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from periapsis.operators import summary
from periapsis.operators.keyed import lookup
from periapsis.queries import bodies, common, raw_lake, reports
from periapsis.session import get_sql_defaults, apply_sql_defaults
from periapsis.sources.scratch import ScratchDirectory, get_checkpoint_dir
from periapsis.sources.warehouse import Warehouse
from tests.builders import DAY, day, list_data_files, make_df, make_record


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_session(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    apply_sql_defaults(session)
    return session


@pytest.fixture
def small_tasks(spark):
    """Return a session with low size thresholds, so that small inputs produce cluster-scale plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    return make_session(spark, settings)


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_flatten_parses_json_once_without_python_udfs(spark, data_dir):
    plan = get_executed_plan(raw_lake.flatten_feeds(spark, data_dir))
    assert plan.count("parseJson") == 1
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)


def test_summary_shuffles_once_and_prunes_columns(small_tasks, data_dir):
    plan = get_executed_plan(
        summary.daily_summary(common.observations(small_tasks, data_dir))
    )
    assert plan.count("Exchange") == 1
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 10


def test_date_and_hazard_filters_are_pushed_down(small_tasks, data_dir):
    plan = get_executed_plan(reports.hazardous_on_date(small_tasks, data_dir))
    assert (
        "EqualTo(observation_date,2025-10-28)" in plan
        and "EqualTo(is_potentially_hazardous,true)" in plan
    )


def test_closest_approaches_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(bodies.closest_approaches_per_day(spark, data_dir)),
    )


def test_reads_by_date_prune_partitions(spark, warehouse):
    table = warehouse.observations
    table.append(
        make_df(
            spark,
            "observations",
            [make_record(observation_date=date) for date in (DAY, day(1), None)],
        )
    )
    [pruned_file] = list_data_files(table, day(1))
    pruned_file.write_text("made up for the test: no longer Parquet")
    assert (
        len(table.read(DAY, DAY).collect()),
        len(table.read_dates([DAY, None]).collect()),
    ) == (1, 2)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_lookup_uses_skew_join_for_hot_key(small_tasks, how):
    skewed_df = small_tasks.range(0, 90_000, 1, 8).selectExpr(
        "if(rand(1) < 1 / 3, 0, id) AS key", "sha(string(id)) AS text"
    )
    joined_df = lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], how
    ).selectExpr("max(hash(*))")
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_append_splits_only_skewed_partitions_across_tasks(small_tasks):
    skewed_df = small_tasks.range(0, 60_000, 1, 8).selectExpr(
        f"DATE '{DAY}' + if(rand(1) < 0.99, 0, 1) AS observation_date",
        "sha(string(id)) AS name",
        "now() AS ingestion_timestamp",
    )
    table = Warehouse.temporary(small_tasks).observations
    table.append(skewed_df)
    assert len(list_data_files(table, DAY)) > 1
    assert len(list_data_files(table, day(1))) == 1


def test_scratch_dir_is_created_under_checkpoint_dir_and_removed(spark):
    with ScratchDirectory(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        scratch_path = Path(urlparse(scratch.path).path)
        assert scratch_path.exists() and scratch_path.parent == Path(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not scratch_path.exists() and scratch_path.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"


def test_shuffle_partitions_scale_with_cluster_unless_configured():
    context = SimpleNamespace(master="yarn", defaultParallelism=8000)
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert (
        get_sql_defaults(SimpleNamespace(conf={}, sparkContext=context))[key] == "32000"
    )
    assert key not in get_sql_defaults(
        SimpleNamespace(
            conf={"spark.sql.shuffle.partitions": "500"}, sparkContext=context
        )
    )


def test_sql_defaults_do_not_override_user_settings(spark):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    assert make_session(spark, {key: "77"}).conf.get(key) == "77"
