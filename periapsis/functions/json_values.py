"""Strict access to JSON through Spark's VARIANT type.

A typed `from_json` can't distinguish between a missing key, a null and a type mismatch. The
loader handles each case differently, so it inspects VARIANT values instead.

Expressions are built as SQL strings. Validating a feed entry takes a few hundred of them, and
building each as a `Column` would cost several JVM calls.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from periapsis.session import apply_sql_defaults


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a VARIANT expression. Nested access extends the path without copying data."""

    root: str
    path: str = "$"

    def at(self, key_path: str) -> "JsonValue":
        """Return the value at a key or dot-separated path."""
        return JsonValue(self.root, f"{self.path}.{key_path}")

    def read(self, sql_type: str) -> str:
        """Return SQL that casts the value to `sql_type`, yielding null if it is missing, null or can't be cast."""
        return f"try_variant_get({self.root}, '{self.path}', '{sql_type}')"

    def text(self) -> str:
        """Return SQL for the value if it is a JSON string, else null. Any type casts to string; only strings to binary."""
        return f"cast({self.read('binary')} AS string)"

    def boolean(self) -> str:
        return f"if({self._type_name()} = 'BOOLEAN', {self.read('boolean')}, NULL)"

    def integer(self) -> str:
        return f"if({self._type_name()} = 'BIGINT', {self.read('bigint')}, NULL)"

    def number(self) -> str:
        return f"if({self._type_name()} IN ('STRING', 'BOOLEAN'), NULL, {self.read('double')})"

    def is_absent(self) -> str:
        return f"({self.read('variant')} IS NULL)"

    def is_null(self) -> str:
        """Return a SQL predicate that is true if the key exists and its value is a JSON null."""
        return f"is_variant_null({self.read('variant')})"

    def is_object(self) -> str:
        return f"({self.read('struct<>')} IS NOT NULL)"

    def _type_name(self) -> str:
        return f"schema_of_variant({self.read('variant')})"


# Path to the parsed value in the output of `parse_json`.
PARSED = JsonValue("parsed", "$[0]")


def parse_json(df: DataFrame, column: str) -> DataFrame:
    """Add `parsed` (accessed via `PARSED`) and `is_json` (true if `column` is exactly one standard JSON value).

    Spark stops parsing after the first value and ignores trailing content. To detect this, the string is
    parsed as the first element of an array, with its own hash appended as a sentinel. The parser
    reads the sentinel as the second element only if there is no trailing content.

    Spark's parser also rejects numbers over 1,000 digits, keys over 50,000 characters, strings over 20 million
    characters, and nesting of 1,000 levels or more. It reports no reason, so `is_json` is false for those too.
    """
    apply_sql_defaults(df.sparkSession)
    sentinel = f"cast(xxhash64({column}) AS string)"
    parsed_sentinel = JsonValue("parsed", "$[1]").read("string")
    parsed_df = df.selectExpr(
        "*", f"try_parse_json(concat('[', {column}, ',', {sentinel}, ']')) AS parsed"
    )
    return parsed_df.selectExpr("*", f"{parsed_sentinel} <=> {sentinel} AS is_json")
