"""Create the warehouse table from its built-in layout or a schema file, and validate its layout."""

import logging
from dataclasses import replace
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from periapsis.operators.schema_specs import parse_specs
from periapsis.records import Field
from periapsis.sources import schemas
from periapsis.sources.layout import Layout
from periapsis.sources.table import Table, WrongLayout
from periapsis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COLUMN_LISTING_SCHEMA = pa.schema(
    {
        "spec_name": pa.string(),
        "position": pa.int32(),
        "column_name": pa.string(),
        "column_type": pa.string(),
        "required": pa.bool_(),
        "description": pa.string(),
        "is_partition": pa.bool_(),
        "cluster_position": pa.int32(),
    }
)


def ensure_layout(table: Table, recreate: bool = False) -> str:
    """Ensure that the table exists with its declared partitioning and clustering.

    Return 'created', 'exists' or 'recreated'. Recreating drops all rows, so it requires `recreate=True`.
    """
    if table.create():
        return "created"
    actual, declared = table.inspect(), table.declared
    if (actual.partition_by, actual.cluster_by) == (
        declared.partition_by,
        declared.cluster_by,
    ):
        return "exists"
    if not recreate:
        raise WrongLayout(
            f"{table.name} is partitioned by {actual.partition_by} and clustered by {actual.cluster_by}."
        )
    log.warning("Dropping %s and its rows because of its layout.", table.name)
    table.recreate()
    return "recreated"


def layout_from_file(spark: SparkSession, path: str) -> Layout:
    """Return the warehouse table's layout with the columns defined in a JSON schema file."""
    raw_spec = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name AS spec_name", "value AS spec"
    )
    spec = parse_specs(raw_spec).first()
    if spec is None or spec.reason:
        raise ValueError(
            f"{path} can't define the table: {spec.reason if spec else 'it is empty'}."
        )
    return _layout_from_spec(spec)


def create_from_specs(warehouse: Warehouse, specs: DataFrame) -> dict[str, Table]:
    """Create an empty table for each valid schema file and return the tables keyed by `spec_name`."""
    # Column names in a schema file may differ only by case, which requires a case-sensitive Spark session.
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    warehouse = Warehouse(session, warehouse.location, warehouse.database)
    tables = {}
    # Each file needs one DDL statement, so this driver loop is bounded by the number of schema versions.
    for spec in parse_specs(specs).toLocalIterator():
        if spec.reason:
            log.warning("Schema file %s is refused: %s.", spec.spec_name, spec.reason)
            continue
        # Hash the spec name, which can be arbitrary text, to get a valid table identifier.
        table_name = f"observations_{sha256(spec.spec_name.encode()).hexdigest()[:16]}"
        tables[spec.spec_name] = warehouse.table(table_name, _layout_from_spec(spec))
        tables[spec.spec_name].create()
    return tables


def list_columns(spark: SparkSession, tables: dict[str, Table]) -> DataFrame:
    """List each table's columns from the catalog, with their partitioning and clustering roles."""
    column_rows = []
    for spec_name, table in tables.items():
        layout = table.inspect()
        cluster_positions = {
            name: position for position, name in enumerate(layout.cluster_by, 1)
        }
        for position, (name, sql_type, description, required) in enumerate(
            layout.fields, 1
        ):
            layout_role = (name in layout.partition_by, cluster_positions.get(name))
            values = (
                spec_name,
                position,
                name,
                sql_type,
                required,
                description,
                *layout_role,
            )
            column_rows.append(dict(zip(COLUMN_LISTING_SCHEMA.names, values)))
    return spark.createDataFrame(
        pa.Table.from_pylist(column_rows, COLUMN_LISTING_SCHEMA)
    )


def _layout_from_spec(spec: Row) -> Layout:
    return replace(
        schemas.OBSERVATIONS,
        fields=tuple(Field(**field.asDict()) for field in spec.fields),
    )
