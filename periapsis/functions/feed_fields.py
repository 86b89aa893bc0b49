"""The declared feed schema: each column's JSON path and accepted values."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from periapsis.functions.json_values import JsonValue

COUNT_KEY = "element_count"
ENTRIES_KEY = "near_earth_objects"
APPROACHES_KEY = "close_approach_data"

# All Unicode whitespace characters; Spark's `trim` only strips ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))
# Spark's casts also accept strings such as '1d', 'NaN' or '2025-1', which are invalid in the feed.
DECIMAL_TEXT = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
DATE_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


@dataclass(frozen=True)
class FieldType:
    """The JSON values a field accepts. `read` returns SQL that yields the typed value, or null if invalid."""

    expected: str
    read: Callable[[JsonValue], str]
    may_be_null: bool = True
    may_be_empty: bool = False


def _cast_if_matches(string_sql: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract({string_sql}, r'{pattern}', 0) AS {sql_type})"


def _parse_label(value: JsonValue) -> str:
    return f"btrim({value.text()}, '{WHITE_SPACE}')"


def _parse_measurement(value: JsonValue) -> str:
    return _cast_if_matches(value.read("string"), DECIMAL_TEXT, "double")


def _parse_measurement_with_commas(value: JsonValue) -> str:
    return _cast_if_matches(
        f"replace({value.read('string')}, ',')", DECIMAL_TEXT, "double"
    )


def _parse_date(value: JsonValue) -> str:
    return _cast_if_matches(value.text(), DATE_TEXT, "date")


TEXT = FieldType("text", JsonValue.text)
LABEL = FieldType("text", _parse_label, may_be_null=False)
FLAG = FieldType("a boolean", JsonValue.boolean)
INTEGER = FieldType("an integer", JsonValue.integer)
NUMBER = FieldType("a number", JsonValue.number)
MEASUREMENT = FieldType(
    "a number or decimal text", _parse_measurement, may_be_null=False
)
MEASUREMENT_WITH_COMMAS = FieldType(
    "a number or decimal text", _parse_measurement_with_commas, may_be_null=False
)
ISO_DATE = FieldType("a YYYY-MM-DD date", _parse_date, may_be_empty=True)


@dataclass(frozen=True)
class FeedField:
    """A column of the flattened record. `default` is a SQL literal used only when the key is missing."""

    column: str
    path: str
    type: FieldType
    default: str | None = None

    def value(self, record: JsonValue) -> str:
        json_value = record.at(self.path)
        value_sql = self.type.read(json_value)
        return (
            f"coalesce({value_sql}, if({json_value.is_absent()}, {self.default}, NULL))"
            if self.default
            else value_sql
        )

    def problem(self, record: JsonValue, typed_struct: str) -> str:
        """Return SQL for the field's validation error, or null. The JSON is re-read only if the typed value is null."""
        json_value = record.at(self.path)
        null_error = "NULL" if self.type.may_be_null else f"'{self.path} is null'"
        empty_clause = (
            f"WHEN {json_value.text()} = '' THEN NULL" if self.type.may_be_empty else ""
        )
        return f"""CASE
            WHEN {typed_struct}.{self.column} IS NOT NULL OR {json_value.is_absent()} THEN NULL
            WHEN {json_value.is_null()} THEN {null_error} {empty_clause}
            ELSE '{self.path} is not {self.type.expected}'
        END"""


# Column mappings for the feed's keys, with defaults for missing keys.
ENTRY_FIELDS = (
    FeedField("neo_id", "id", TEXT),
    FeedField("neo_reference_id", "neo_reference_id", TEXT),
    FeedField("name", "name", LABEL, "''"),
    FeedField("absolute_magnitude_h", "absolute_magnitude_h", NUMBER, "0D"),
    FeedField(
        "estimated_diameter_min_meters",
        "estimated_diameter.meters.estimated_diameter_min",
        MEASUREMENT,
        "0D",
    ),
    FeedField(
        "estimated_diameter_max_meters",
        "estimated_diameter.meters.estimated_diameter_max",
        MEASUREMENT,
        "0D",
    ),
    FeedField(
        "is_potentially_hazardous", "is_potentially_hazardous_asteroid", FLAG, "false"
    ),
    FeedField("is_sentry_object", "is_sentry_object", FLAG, "false"),
    FeedField("nasa_jpl_url", "nasa_jpl_url", TEXT, "''"),
)
APPROACH_FIELDS = (
    FeedField("observation_date", "close_approach_date", ISO_DATE),
    FeedField("epoch_close_approach", "epoch_date_close_approach", INTEGER),
    FeedField(
        "relative_velocity_kmh",
        "relative_velocity.kilometers_per_hour",
        MEASUREMENT_WITH_COMMAS,
        "0D",
    ),
    FeedField(
        "miss_distance_km", "miss_distance.kilometers", MEASUREMENT_WITH_COMMAS, "0D"
    ),
    FeedField(
        "miss_distance_astronomical", "miss_distance.astronomical", MEASUREMENT, "0D"
    ),
    FeedField("miss_distance_lunar", "miss_distance.lunar", MEASUREMENT, "0D"),
    FeedField("orbiting_body", "orbiting_body", TEXT, "'Earth'"),
)


def typed_struct_sql(record: JsonValue, fields: Sequence[FeedField]) -> str:
    """Return SQL for a struct containing each field's typed value."""
    struct_args = ", ".join(
        f"'{field.column}', {field.value(record)}" for field in fields
    )
    return f"named_struct({struct_args})"


def first_error_sql(
    record: JsonValue, record_label: str, typed_struct: str, fields: Sequence[FeedField]
) -> str:
    """Return SQL for the record's first validation error, or null. `typed_struct` is its `typed_struct_sql` result."""
    split_paths = [field.path.split(".") for field in fields]
    parent_paths = dict.fromkeys(
        ".".join(keys[:depth]) for keys in split_paths for depth in range(1, len(keys))
    )
    error_exprs = [f"if({record.is_object()}, NULL, '{record_label} is not an object')"]
    for path in parent_paths:
        parent = record.at(path)
        error_exprs.append(
            f"if({parent.is_object()} OR {parent.is_absent()}, NULL, '{path} is not an object')"
        )
    error_exprs += [field.problem(record, typed_struct) for field in fields]
    return f"coalesce({', '.join(error_exprs)})"
