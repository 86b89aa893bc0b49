"""Tests for warehouse tables: layout, full-scan protection, and partition-level write isolation."""

from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest

from periapsis.plans import layouts, maintenance
from periapsis.records import CLUSTER_COLUMNS, Field
from periapsis.session import overriding
from periapsis.sources.inputs import SCHEMAS
from periapsis.sources.schemas import OBSERVATIONS
from periapsis.sources.table import DateFilterRequired, WrongLayout
from periapsis.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    collect_multiset,
    day,
    make_document,
    make_entry,
    list_data_files,
    make_df,
    minute,
    payload,
    make_record,
)
from tests.odd_tables import generate_edge_case_record


@pytest.fixture
def table(spark, warehouse):
    """Return a table with one row on each of two dates and one row with a null date."""
    rows = [
        make_record(observation_date=partition_date)
        for partition_date in (DAY, day(1), None)
    ]
    warehouse.observations.append(make_df(spark, "observations", rows))
    return warehouse.observations


def test_read_requires_date_filter_or_full_scan(table):
    with pytest.raises(DateFilterRequired):
        table.read()
    assert (table.read(first=DAY).count(), table.read(last=DAY).count()) == (2, 1)
    assert table.read(full_scan=True).count() == 3


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT count(*) FROM {0}",
        "SELECT * FROM {0} WHERE observation_date = '2025-10-28' OR is_potentially_hazardous",
        "SELECT * FROM {0} WHERE observation_date IS NOT NULL",
        "SELECT (SELECT max(neo_id) FROM {0}) FROM {0} WHERE observation_date = '2025-10-28'",
    ],
)
def test_sql_requires_date_filter_or_full_scan(warehouse, table, statement):
    with pytest.raises(DateFilterRequired):
        warehouse.sql(statement.format(table.name))
    assert warehouse.sql(statement.format(table.name), full_scan=True).count() > 0


@pytest.mark.parametrize(
    ("condition", "rows"),
    [
        ("= '2025-10-28' AND is_potentially_hazardous = true", 1),
        ("<= CURRENT_DATE + 9999", 2),
        ("IS NULL", 1),
    ],
)
def test_sql_with_date_filter_succeeds(warehouse, table, condition, rows):
    assert (
        warehouse.sql(
            f"SELECT * FROM {table.name} WHERE observation_date {condition}"
        ).count()
        == rows
    )


@pytest.mark.parametrize(
    "statement",
    [
        "CREATE TABLE {1}.copy USING parquet AS SELECT * FROM {0}",
        "INSERT INTO {0} SELECT * FROM {0}",
        "WITH every AS (SELECT * FROM {0}) INSERT INTO {0} SELECT * FROM every",
    ],
)
def test_sql_write_requires_date_filter_on_source_query(warehouse, table, statement):
    statement = statement.format(table.name, warehouse.database)
    with pytest.raises(DateFilterRequired):
        warehouse.sql(statement)
    assert table.read(full_scan=True).count() == 3
    warehouse.sql(f"{statement} WHERE observation_date = '{DAY}'")


def test_sql_rejects_uninspectable_statements(warehouse, table):
    insert_sql = f"INSERT INTO {table.name} SELECT * FROM {table.name}"
    for statement in (
        f"CACHE TABLE {table.name}",
        f"EXECUTE IMMEDIATE '{insert_sql}'",
        f"BEGIN {insert_sql}; END",
    ):
        with pytest.raises(DateFilterRequired):
            warehouse.sql(statement)
    assert (
        table.read(full_scan=True).count()
        == warehouse.sql(f"SHOW PARTITIONS {table.name}").count()
        == 3
    )


def test_variable_syntax_in_schema_is_not_substituted(spark, warehouse):
    layout = replace(
        OBSERVATIONS,
        fields=(
            *OBSERVATIONS.fields,
            Field("cost${x}", "double", "${system:java.version}"),
        ),
    )
    table = warehouse.table("costly", layout)
    table.append(make_df(spark, "observations", [make_record()]))
    assert table.inspect() == layout and table.read(DAY).columns[-1] == "cost${x}"
    with overriding(spark, {"spark.sql.variable.substitute": "true"}), pytest.raises(
        ValueError, match="substitute"
    ):
        warehouse.table("refused", layout).create()


def test_catalog_layout_matches_declared_layout(table):
    assert table.inspect() == OBSERVATIONS


def test_files_are_sorted_by_clustering_columns(spark, warehouse):
    rng = Random(0)
    rows = [
        generate_edge_case_record(rng) | {"observation_date": day(i % 2)}
        for i in range(200)
    ]
    warehouse.observations.append(make_df(spark, "observations", rows).repartition(4))
    [file] = list_data_files(warehouse.observations, DAY)
    stored_rows = pq.ParquetFile(file).read(list(CLUSTER_COLUMNS)).to_pylist()
    sort_keys = [
        [(value is not None, value) for value in row.values()] for row in stored_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_replace_dates_does_not_rewrite_other_partitions(spark, table):
    other_files = list_data_files(table, day(1), None)
    rows = [
        make_record(neo_id="new"),
        make_record(neo_id="late", observation_date=day(1)),
    ]
    assert table.replace_dates(make_df(spark, "observations", rows), [DAY]) == {
        DAY,
        day(1),
    }
    assert other_files < list_data_files(table, day(1), None)
    assert collect_multiset(table.read(DAY, DAY), "neo_id") == {("new",): 1}


def test_failed_write_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="required column name is null"):
        table.replace_dates(
            make_df(spark, "observations", [make_record(name=None)]).repartition(1),
            [DAY],
        )
    assert collect_multiset(table.read(DAY, DAY)) == collect_multiset([make_record()])


def test_append_does_not_commit_orphaned_task_output(spark, table):
    [file] = list_data_files(table, DAY)
    orphaned_dir = (
        file.parents[1] / "_temporary" / "0" / "task_1_0001_m_000000" / file.parent.name
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-left.parquet").write_bytes(file.read_bytes())
    table.append(make_df(spark, "observations", [make_record(neo_id="new")]))
    assert collect_multiset(table.read(DAY, DAY), "neo_id") == {
        ("1001",): 1,
        ("new",): 1,
    }


def test_append_rejects_unknown_columns(spark, table):
    with pytest.raises(ValueError, match="no columns"):
        table.append(
            make_df(spark, "observations", [make_record()]).withColumnRenamed(
                "neo_id", "id"
            )
        )


def test_drop_dates_deletes_partition_files(table):
    dropped_files = list_data_files(table, DAY, None)
    table.drop_dates([DAY, None, day(9)])
    assert table.dates() == {day(1)}
    assert len(dropped_files) == 2 and not any(file.exists() for file in dropped_files)


def test_retention_keeps_boundary_and_null_partitions(table):
    retained_files = list_data_files(table, day(1), None)
    assert maintenance.drop_expired_partitions(table, as_of=day(11), keep_days=10) == {
        DAY
    }
    assert (
        maintenance.drop_expired_partitions(table, as_of=day(11), keep_days=10) == set()
    )
    assert list_data_files(table, DAY, day(1), None) == retained_files


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, table):
    latest_record = make_record(name="newer", ingestion_timestamp=minute(1))
    table.append(
        make_df(
            spark, "observations", [latest_record, make_record(observation_date=None)]
        )
    )
    other_files = list_data_files(table, day(1), None)
    assert maintenance.deduplicate(table) == {DAY}
    assert collect_multiset(table.read(DAY, DAY)) == collect_multiset([latest_record])
    assert list_data_files(table, day(1), None) == other_files
    assert maintenance.deduplicate(table) == set()


def test_compaction_merges_files_and_preserves_rows(spark, table):
    table.append(make_df(spark, "observations", [make_record()]))
    assert len(list_data_files(table, DAY)) == 2
    assert maintenance.compact(table, [DAY, day(1)]) == {DAY}
    assert (len(list_data_files(table, DAY)), table.read(full_scan=True).count()) == (
        1,
        4,
    )


def test_migration_requires_empty_table(spark, table):
    with pytest.raises(ValueError, match="already holds rows"):
        maintenance.migrate(table, make_df(spark, "observations", [make_record()]))


def test_append_succeeds_after_adding_column(spark, table):
    documents_df = make_df(
        spark,
        "raw_feeds",
        [make_document("a", payload(make_entry({"orbit_class": "inner"})))],
    )
    maintenance.add_feed_column(table, documents_df, "orbit_class")
    table.append(make_df(spark, "observations", [make_record()]))
    assert collect_multiset(table.read(full_scan=True), "orbit_class") == {
        ("inner",): 3,
        (None,): 1,
    }
    maintenance.add_feed_column(table, documents_df, "orbit_class")
    assert collect_multiset(table.read(full_scan=True), "orbit_class") == {
        ("inner",): 4
    }
    with pytest.raises(ValueError):
        maintenance.add_feed_column(table, documents_df, "name")


@pytest.mark.parametrize("wrong", [{"cluster_by": ()}, {"partition_by": ()}])
def test_layout_mismatch_recreates_table_only_when_allowed(spark, warehouse, wrong):
    warehouse.table("observations", replace(OBSERVATIONS, **wrong)).append(
        make_df(spark, "observations", [make_record()])
    )
    table = warehouse.observations
    with pytest.raises(WrongLayout):
        layouts.ensure_layout(table)
    assert table.read(full_scan=True).count() == 1
    assert [layouts.ensure_layout(table, recreate=True) for _ in range(2)] == [
        "recreated",
        "exists",
    ]
    assert (table.inspect(), table.read(full_scan=True).count()) == (OBSERVATIONS, 0)


@pytest.mark.parametrize("partitions", ["", "PARTITIONED BY (observation_date)"])
def test_table_created_with_plain_sql_is_never_fully_overwritten(
    spark, warehouse, partitions
):
    table = warehouse.observations
    spark.sql(
        f"CREATE TABLE {table.name} ({SCHEMAS['observations']}) USING parquet {partitions}"
    )
    with pytest.raises(WrongLayout):
        layouts.ensure_layout(table)
    with pytest.raises(WrongLayout):
        table.replace_dates(make_df(spark, "observations", [make_record()]), [DAY])


def test_recovers_tables_when_database_is_missing_from_catalog(spark, warehouse, table):
    table.add_column(Field("remark", "string"))
    reopened = Warehouse(spark, warehouse.location, "reopened")
    assert reopened.observations.inspect() == table.inspect()
    assert collect_multiset(
        reopened.observations.read(full_scan=True)
    ) == collect_multiset(table.read(full_scan=True))
    [file] = list_data_files(table, DAY)
    reopened.observations.drop_dates([DAY])
    assert not file.exists()


def test_rejects_database_registered_at_different_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "taken")
    Warehouse(spark, str(tmp_path / "one"), "taken")
    with pytest.raises(ValueError, match="is kept in"):
        Warehouse(spark, str(tmp_path / "other"), "taken")
