"""Detect schema drift by profiling the keys and JSON types of feed entries at any nesting depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.json_values import JsonValue
from periapsis.operators import feed

_VALUE = JsonValue("value")
_NODES_SCHEMA = "array<struct<path: string, fields: map<string, variant>, items: array<variant>, json_type: string>>"


def schema_drift(documents: DataFrame) -> DataFrame:
    """Return the occurrence count, document count and run date range for each entry path and JSON type.

    Each document is traversed in the JVM task that parses it. Only partial aggregates per path are shuffled.
    """
    paths_df = feed.parse_document_envelopes(
        documents.select("run_date", "payload")
    ).selectExpr("run_date", f"{_walk_json_sql()} AS seen")
    # Emit each document's paths twice: in full to count occurrences, and deduplicated to count documents.
    tagged_df = paths_df.selectExpr(
        "run_date",
        "posexplode(array(seen, array_distinct(seen))) AS (is_distinct, seen)",
    )
    occurrences_df = tagged_df.selectExpr(
        "run_date", "is_distinct", "explode(seen) AS sighting"
    )
    counts_df = occurrences_df.groupBy("sighting").agg(
        F.expr("count_if(is_distinct = 0) AS occurrences"),
        F.expr("count_if(is_distinct = 1) AS documents"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
    parts = "split(sighting, ' ', 2)"
    return counts_df.selectExpr(
        f"{parts}[1] AS path", f"{parts}[0] AS json_type", "* EXCEPT (sighting)"
    )


def _walk_json_sql() -> str:
    """Build SQL that lists the space-separated type and path of every value nested in the entries of `listing`.

    The traversal is breadth-first: each step expands one level of objects and arrays. SQL has no while
    loop, so 32 groups of 32 steps cover the 1,000 levels Spark can parse. Groups with no nodes left are skipped.
    """
    children = f"""flatten(transform(state.open, node -> coalesce(
        zip_with(map_keys(node.fields), map_values(node.fields),
            (key, value) -> {_node_sql("concat_ws('.', node.path, key)")}),
        transform(node.items, value -> {_node_sql("concat(node.path, '[]')")}))))"""
    step = f"""transform(array({children}), level -> struct(
        filter(level, node -> node.json_type IN ('object', 'array')) AS open,
        concat(state.seen, transform(level, node -> concat(node.json_type, ' ', node.path))) AS seen))[0]"""
    entries = f"transform(flatten(map_values(coalesce(listing, map('', array())))), value -> {_node_sql('string(NULL)')})"
    initial_state = f"""cast(struct(filter({entries}, node -> node.json_type = 'object'), array())
        AS struct<open: {_NODES_SCHEMA}, seen: array<string>>)"""
    build_loop = "aggregate(sequence(1, 32), {}, (state, turn) -> if(size(state.open) = 0, state, {}))".format
    return f"{build_loop(initial_state, build_loop('state', step))}.seen"


def _node_sql(path: str) -> str:
    """Build SQL for the traversal node of `value`.

    Objects and arrays are checked first because `schema_of_variant` would infer their full nested schema.
    """
    parts = f"struct({_VALUE.read('map<string, variant>')} AS fields, {_VALUE.read('array<variant>')} AS items)"
    json_type = """CASE
        WHEN parts.fields IS NOT NULL THEN 'object'
        WHEN parts.items IS NOT NULL THEN 'array'
        ELSE coalesce(map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')[schema_of_variant(value)], 'number')
    END"""
    node = (
        f"struct({path} AS path, parts.fields, parts.items, {json_type} AS json_type)"
    )
    return f"transform(array({parts}), parts -> {node})[0]"
