"""Warehouse table definitions, and their conversion to and from Spark catalog metadata."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from periapsis.records import Field

# Spark can't cluster a partitioned Parquet table, drops NOT NULL constraints, and moves partition columns
# to the end. These table properties preserve all three as column positions in the declared schema.
CLUSTER_POSITIONS_PROPERTY = "periapsis.cluster_positions"
REQUIRED = "periapsis.required_positions"
PARTITION_POSITIONS_PROPERTY = "periapsis.partition_positions"
NEEDS_DATE_FILTER_PROPERTY = "periapsis.needs_date_filter"
FEED_KEYS_PROPERTY = "periapsis.feed_keys"

OVERWRITE_OPTION = "partitionOverwriteMode"
ROW_GROUP_OPTION = "parquet.block.size"
PARQUET_ROW_GROUP_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Layout:
    """Schema and physical layout of a table.

    The first `partition_by` column is a date. Files are sorted by `cluster_by`, so that filters on
    those columns skip row groups and pages. A row group is also the smallest unit a task can read.
    `feed_keys` are added columns that every load populates from the feed entry keys of the same name.
    """

    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    description: str = ""
    needs_date_filter: bool = False
    row_group_bytes: int = 32 * 1024 * 1024
    overwrite_mode: str = "dynamic"
    feed_keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def create_statement(self, table: str) -> str:
        def serialize_positions(column_names: tuple[str, ...]) -> str:
            return json.dumps([self.columns.index(name) for name in column_names])

        properties = {
            CLUSTER_POSITIONS_PROPERTY: serialize_positions(self.cluster_by),
            REQUIRED: serialize_positions(
                tuple(field.name for field in self.fields if field.required)
            ),
            PARTITION_POSITIONS_PROPERTY: serialize_positions(self.partition_by),
            NEEDS_DATE_FILTER_PROPERTY: json.dumps(self.needs_date_filter),
            FEED_KEYS_PROPERTY: " ".join(self.feed_keys),
        }
        options = {
            OVERWRITE_OPTION: self.overwrite_mode,
            ROW_GROUP_OPTION: self.row_group_bytes,
            # Within a date partition, only the clustering columns repeat enough to benefit from dictionary encoding.
            "parquet.enable.dictionary": "false",
            **{f"parquet.enable.dictionary#{name}": "true" for name in self.cluster_by},
        }
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            if self.partition_by
            else ""
        )
        return f"""
            CREATE TABLE IF NOT EXISTS {table} ({", ".join(map(column_definition, self.fields))})
            USING parquet OPTIONS ({_pairs(options)}) {partition_clause}
            COMMENT {to_sql_literal(self.description)}
            TBLPROPERTIES ({_pairs(properties)})
        """

    @classmethod
    def of_table(cls, spark: SparkSession, table: str) -> Self:
        """Build a layout from a table's catalog metadata, even if this library did not create the table."""
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        properties = metadata.get("table_properties", {})
        options = {
            key.lower(): value
            for key, value in metadata.get("storage_properties", {}).items()
        }
        cluster_positions, required_positions, partition_positions = (
            json.loads(properties.get(key, "[]"))
            for key in (
                CLUSTER_POSITIONS_PROPERTY,
                REQUIRED,
                PARTITION_POSITIONS_PROPERTY,
            )
        )
        partition_by = tuple(metadata.get("partition_columns", ()))

        schema = spark.table(table).schema
        partition_columns_by_position = dict(
            sorted(zip(partition_positions, partition_by))
        )
        columns = [
            column
            for column in schema
            if column.name not in partition_columns_by_position.values()
        ]
        for position, name in partition_columns_by_position.items():
            columns.insert(position, schema[name])
        return cls(
            fields=tuple(
                Field(
                    column.name,
                    column.dataType.simpleString(),
                    column.metadata.get("comment", ""),
                    index in required_positions,
                )
                for index, column in enumerate(columns)
            ),
            partition_by=partition_by,
            cluster_by=tuple(columns[position].name for position in cluster_positions),
            description=metadata.get("comment", ""),
            needs_date_filter=properties.get(NEEDS_DATE_FILTER_PROPERTY) == "true",
            row_group_bytes=int(options.get(ROW_GROUP_OPTION, PARQUET_ROW_GROUP_BYTES)),
            overwrite_mode=options.get(OVERWRITE_OPTION.lower(), "static").lower(),
            feed_keys=tuple(properties.get(FEED_KEYS_PROPERTY, "").split()),
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        data = json.loads(text)
        fields = tuple(Field(*field) for field in data.pop("fields"))
        return cls(
            fields,
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in data.items()
            },
        )


def fields(ddl: str) -> tuple[Field, ...]:
    """Parse a DDL string such as 'run_id bigint, run_date date' into nullable fields."""
    return tuple(Field(*column.split()) for column in ddl.split(","))


def column_definition(field: Field) -> str:
    return (
        f"{quoted(field.name)} {field.type} COMMENT {to_sql_literal(field.description)}"
    )


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote text as an SQL string literal. `{` is escaped for sessions with `${...}` variable substitution enabled."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def _pairs(settings: dict[str, object]) -> str:
    return ", ".join(
        f"{to_sql_literal(key)} = '{value}'" for key, value in settings.items()
    )
