"""Flatten feed JSON: explode documents into entries, and entries into one row per close approach.

Parsing never fails. Each input gets a rejection `reason`, which is null if it is well-formed,
and the job decides whether to fail the day's run or quarantine the input. All steps run
row by row in the JVM without a shuffle. Columns other than `payload` are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from periapsis.functions.feed_fields import (
    APPROACH_FIELDS,
    APPROACHES_KEY,
    COUNT_KEY,
    ENTRIES_KEY,
    ENTRY_FIELDS,
    first_error_sql,
    typed_struct_sql,
)
from periapsis.functions.json_values import PARSED, JsonValue, parse_json
from periapsis.records import FEED_COLUMNS

INVALID_JSON_REASON = "not valid JSON, or beyond the limits of the parser"
ENTRY = JsonValue("entry")
APPROACH = JsonValue("approach")


def parse_document_envelopes(documents: DataFrame) -> DataFrame:
    """Parse each document into one row with its header and `listing`, a map from date key to an array of entries.

    A malformed document has a null `listing`, a `reason`, and its original text in `raw_content`.
    """
    listing = PARSED.at(ENTRIES_KEY)
    count = PARSED.at(COUNT_KEY)
    reason = f"""CASE
        WHEN NOT is_json THEN '{INVALID_JSON_REASON}'
        WHEN NOT {PARSED.is_object()} THEN 'the document is not an object'
        WHEN listing IS NULL THEN if({listing.is_absent()}, NULL, '{ENTRIES_KEY} is not an object')
        WHEN flatten(map_values(listing)) IS NULL THEN '{ENTRIES_KEY} holds other values than arrays'
    END"""
    return (
        parse_json(documents, "payload")
        .selectExpr("*", f"{listing.read('map<string, array<variant>>')} AS listing")
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr(
            "* EXCEPT (payload, parsed, is_json, listing)",
            f"if({count.is_absent()}, 0, {count.integer()}) AS element_count",
            "if(listing IS NULL, 0L, size(listing)) AS date_keys",
            "if(reason IS NULL, NULL, payload) AS raw_content",
            "if(reason IS NULL, listing, NULL) AS listing",
        )
    )


def explode_document_entries(documents: DataFrame) -> DataFrame:
    """Explode documents into one validated row per entry, located by `date_key` and `entry_position`.

    A malformed document, or a document or date key without entries, yields one row with a null `entry`.
    """
    return _validate_entries(
        parse_document_envelopes(documents)
        .selectExpr(
            "* EXCEPT (listing)", "explode_outer(listing) AS (date_key, entries)"
        )
        .selectExpr(
            "* EXCEPT (entries)", "posexplode_outer(entries) AS (entry_index, entry)"
        )
        .selectExpr("* EXCEPT (entry_index)", "entry_index + 1 AS entry_position")
    )


def extract_message_entries(messages: DataFrame) -> DataFrame:
    """Return one validated row per message. Each `payload` should contain a single entry."""
    return _validate_entries(
        parse_json(messages, "payload").selectExpr(
            "* EXCEPT (payload, parsed, is_json)",
            f"CASE WHEN payload IS NULL THEN 'no payload' WHEN NOT is_json THEN '{INVALID_JSON_REASON}' END AS reason",
            "payload AS raw_content",
            f"if(is_json, {PARSED.read('variant')}, NULL) AS entry",
        )
    )


def parse_documents(documents: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Parse documents into one row per approach, with a 1-based `approach_no` and the 16 feed columns.

    Input without approaches, including malformed input, yields one row with a null `approach_no`,
    so a job that needs both `records` and `select_rejects` can parse once and reuse the result.

    If `extra_keys` is given, the `added` array holds the entry's string value for each key, or null for non-strings.
    """
    entries = explode_document_entries(documents)
    if extra_keys:
        entries = entries.selectExpr(
            "*",
            f"array({', '.join(ENTRY.at(key).text() for key in extra_keys)}) AS added",
        )
    return _explode_approaches(entries)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse single-entry messages into one row per approach, like `parse_documents`."""
    return _explode_approaches(extract_message_entries(messages))


def records(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the parsed approach rows, with `passthrough_columns` followed by the 16 feed columns."""
    return parsed_df.filter("approach_no IS NOT NULL").selectExpr(
        *passthrough_columns, *FEED_COLUMNS
    )


def select_rejects(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the malformed documents and entries from parsed documents, each with its raw content."""
    return parsed_df.filter("reason IS NOT NULL").selectExpr(
        "file_name",
        "date_key",
        "entry_position",
        "run_date",
        "if(entry_position IS NULL, 'document', 'entry') AS level",
        "reason",
        "raw_content",
        *passthrough_columns,
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten all well-formed input into records, each with its source file name and run date."""
    return records(parse_documents(documents), "file_name", "run_date")


def _validate_entries(entries: DataFrame) -> DataFrame:
    """Validate entries and add their typed `fields`, typed `approaches` and JSON `raw_approaches`.

    A malformed entry gets a `reason` and keeps its `raw_content`. All its approaches are dropped, even valid ones.
    """
    approaches_json = ENTRY.at(APPROACHES_KEY)
    approach_error = first_error_sql(APPROACH, "an approach", "typed", APPROACH_FIELDS)
    entry_error = f"""coalesce(
        {first_error_sql(ENTRY, "the entry", "fields", ENTRY_FIELDS)},
        CASE
            WHEN raw_approaches IS NOT NULL
                THEN array_min(zip_with(raw_approaches, approaches, (approach, typed) -> {approach_error}))
            WHEN NOT ({approaches_json.is_absent()} OR {approaches_json.is_null()}) THEN '{APPROACHES_KEY} is not an array'
        END
    )"""
    return (
        entries.selectExpr(
            "*", f"{approaches_json.read('array<variant>')} AS raw_approaches"
        )
        .selectExpr(
            "*",
            f"{typed_struct_sql(ENTRY, ENTRY_FIELDS)} AS fields",
            f"transform(raw_approaches, approach -> {typed_struct_sql(APPROACH, APPROACH_FIELDS)}) AS approaches",
        )
        .selectExpr(
            "* EXCEPT (reason)", f"if(entry IS NULL, reason, {entry_error}) AS reason"
        )
        .selectExpr(
            "* EXCEPT (raw_content, approaches, raw_approaches)",
            "if(reason IS NULL, NULL, coalesce(raw_content, to_json(entry))) AS raw_content",
            "if(reason IS NULL, approaches, NULL) AS approaches",
            "if(reason IS NULL, raw_approaches, NULL) AS raw_approaches",
        )
    )


def _explode_approaches(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "* EXCEPT (entry, approaches, raw_approaches)",
        "posexplode_outer(approaches) AS (approach_index, approach)",
    ).selectExpr(
        "* EXCEPT (approach_index, fields, approach)",
        "approach_index + 1 AS approach_no",
        "fields.*",
        "approach.*",
    )
