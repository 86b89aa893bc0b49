"""Validate JSON schema files and compare them with a table.

A schema file is an array of objects with a `name`, a `type`, a `mode` and optionally a `description`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.json_values import PARSED, JsonValue, parse_json
from periapsis.records import CLUSTER_COLUMNS, DATE_COLUMN

# Maps schema file type names to Spark SQL types.
SPEC_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def parse_specs(specs_df: DataFrame) -> DataFrame:
    """Parse each named `spec` into `fields`, with a rejection `reason` if it is not a valid schema for the table."""
    item = JsonValue("item")
    type_cases = " ".join(
        f"WHEN '{name}' THEN '{sql_type}'" for name, sql_type in SPEC_TYPES.items()
    )
    fields_sql = f"""transform({PARSED.read("array<variant>")}, item -> named_struct(
        'name', {item.at("name").text()},
        'type', CASE {item.at("type").text()} {type_cases} END,
        'description', coalesce({item.at("description").text()}, ''),
        'required', CASE {item.at("mode").text()} WHEN 'REQUIRED' THEN true WHEN 'NULLABLE' THEN false END
    ))"""
    has_cluster_cols = " AND ".join(
        f"array_contains(fields.name, '{name}')" for name in CLUSTER_COLUMNS
    )
    reason_sql = f"""CASE
        WHEN NOT is_json OR fields IS NULL THEN 'not a JSON array'
        WHEN exists(fields, field -> field.name IS NULL) THEN 'a field has no name'
        WHEN exists(fields, field -> field.type IS NULL) THEN 'a field has no known type'
        WHEN exists(fields, field -> field.required IS NULL) THEN 'a field has no known mode'
        WHEN size(array_distinct(fields.name)) < size(fields) THEN 'a name is repeated'
        WHEN NOT exists(fields, field -> field.name = '{DATE_COLUMN}' AND field.type = 'date') THEN 'no DATE field {DATE_COLUMN}'
        WHEN NOT ({has_cluster_cols}) THEN 'a clustering field is missing'
    END"""
    return (
        parse_json(specs_df, "spec")
        .selectExpr("*", f"{fields_sql} AS fields")
        .selectExpr("spec_name", "fields", f"{reason_sql} AS reason")
    )


def compare_with_table(specs_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Compare each valid spec with the table, checking presence, type and null constraints for every column in either."""
    map_entries = ", ".join(
        f"'{name}', named_struct('type', '{sql_type}', 'nulls', count(*) - count({name}))"
        for name, sql_type in table_df.dtypes
    )
    status_sql = """CASE
        WHEN stored IS NULL THEN 'not_in_table'
        WHEN wanted IS NULL THEN 'not_in_spec'
        WHEN wanted.type != stored.type THEN 'type_differs'
        WHEN wanted.required AND stored.nulls > 0 THEN 'has_nulls'
        ELSE 'ok'
    END"""
    return (
        parse_specs(specs_df)
        .filter("reason IS NULL")
        .select(
            "spec_name",
            F.map_from_arrays("fields.name", "fields").alias("in_spec"),
            table_df.selectExpr(f"map({map_entries})").scalar().alias("in_table"),
        )
        .selectExpr(
            "*",
            "explode(array_union(map_keys(in_spec), map_keys(in_table))) AS column_name",
        )
        .selectExpr(
            "*", "in_spec[column_name] AS wanted", "in_table[column_name] AS stored"
        )
        .selectExpr(
            "spec_name",
            "column_name",
            "stored.nulls AS null_rows",
            f"{status_sql} AS status",
        )
    )
