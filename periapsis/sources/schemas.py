"""Schemas and physical layouts of the warehouse tables."""

from dataclasses import replace

from periapsis.records import CLUSTER_COLUMNS, DATE_COLUMN, FEED_FIELDS, RECORD_FIELDS
from periapsis.sources.layout import Layout, fields

_REJECT_FIELDS = fields(
    "file_name string, date_key string, entry_position int, run_date date, level string, reason string,"
    "raw_content string"
)

OBSERVATIONS = Layout(
    RECORD_FIELDS,
    partition_by=(DATE_COLUMN,),
    cluster_by=CLUSTER_COLUMNS,
    description="Close approaches of small bodies: one row per object and approach",
    needs_date_filter=True,
)

# Raw data lake. Documents are packed into Parquet files, since one file per document would mean billions of files.

RAW_DOCUMENTS = Layout(
    fields(
        "file_name string, run_date date, landed_at timestamp, response_id bigint, payload string, landing bigint"
    ),
    partition_by=("run_date",),
    description="Feed documents exactly as they were fetched, one row per file name and landing",
    # Payloads are 10x larger uncompressed and slow to parse, so even one day's file should split across many tasks.
    row_group_bytes=2 * 1024 * 1024,
)
LAKE_INDEX = Layout(
    fields("file_name string, run_date date, landing bigint"),
    cluster_by=("file_name",),
    description="Where each landing put each name, so that a landing need not open the lake",
)
SUPERSEDED_DOCUMENTS = Layout(
    fields("file_name string, run_date date, landing bigint, replaced_by bigint"),
    partition_by=("run_date",),
    description="Documents in the lake or the archive that a later landing has replaced",
)
RAW_VERSIONS = Layout(
    fields(
        "file_name string, version int, run_date date, response_id bigint, valid_from timestamp, digest string,"
        "payload_bytes bigint, payload string"
    ),
    partition_by=("run_date",),
    description="Every version of every feed document; only ever appended to",
)
UNLANDED_RESPONSES = Layout(
    fields(
        "response_id bigint, file_name string, run_date date, fetched_at timestamp, reason string"
    ),
    partition_by=("run_date",),
    description="Responses that the latest landing of their run date passed over",
)

# Quarantine tables.

FEED_QUARANTINE = Layout(
    _REJECT_FIELDS,
    partition_by=("run_date",),
    description="Malformed documents and entries",
)
HELD_BATCHES = Layout(
    fields("run_date date, run_id bigint, record_id bigint") + RECORD_FIELDS,
    partition_by=("run_date", "run_id"),
    description="Staged batches that failed a quality check",
)
KEYLESS_RECORDS = Layout(
    fields("ingestion_date date, run_id bigint, record_id bigint") + RECORD_FIELDS,
    partition_by=("ingestion_date", "run_id"),
    description="Staged records that can't be merged because their approach key holds a null",
)

# Job reports and progress tracking.

LOAD_REPORTS = Layout(
    fields(
        "execution_date date, status string, batch_rows bigint, records_loaded bigint, unique_neos bigint,"
        "hazardous_count bigint, closest_approach_km double"
    ),
    partition_by=("execution_date",),
    description="Outcome of the latest run of each date",
)
STEP_IN_PROGRESS = Layout(
    fields("days array<date>, clock timestamp"),
    description="One row, or none: the dates that a catch-up has begun to write and not finished",
)
STEP_APPENDS = Layout(
    RECORD_FIELDS,
    description="What the step in progress must leave in the dates it appends to",
)
QUALITY_VIOLATIONS = Layout(
    fields("execution_date date, scope string, check_name string, row_count bigint")
    + tuple(field._replace(required=False) for field in RECORD_FIELDS),
    partition_by=("execution_date", "scope"),
    cluster_by=("check_name",),
    description="One row per violation; a duplicate has only its object, date and number of rows",
)
QUALITY_REPORTS = Layout(
    fields(
        "execution_date date, scope string, check_name string, violations bigint, passed boolean"
    ),
    partition_by=("execution_date", "scope"),
    description="Pass or fail of each quality check, on the whole table or on a range of dates",
)
RUN_CHECKS = Layout(
    fields(
        "execution_date date, status string, required_violations bigint, negative_violations bigint,"
        "diameter_violations bigint, duplicate_violations bigint, load_violations bigint, passed boolean,"
        "table_rows bigint, records_loaded bigint, final_date_rows bigint"
    ),
    partition_by=("execution_date",),
    description="The whole table's quality right after each run of a catch-up",
)
FILE_REPORTS = Layout(
    fields(
        "file_name string, run_date date, file_bytes bigint, reject_count bigint, flat_rows bigint, status string,"
        "final_date_rows bigint"
    ),
    description="Every file of the latest load from a folder, with the outcome of its date",
)
BATCH_VERDICTS = Layout(
    fields(
        "run_id bigint, run_date date, batch_rows bigint, required_violations bigint, negative_violations bigint,"
        "diameter_violations bigint, duplicate_violations bigint, load_violations bigint, published boolean"
    ),
    partition_by=("run_date", "run_id"),
    description="Quality of each staged batch before its load",
)
MODEL_REPORTS = Layout(
    fields(
        "model string, trained_at timestamp, training_objects bigint, scored_objects bigint, roc_area double"
    ),
    description="Quality of each trained model on the objects that it didn't see",
)

# Summary tables.

# Fingerprint of the source files that each date's row was computed from.
_FINGERPRINT_FIELDS = fields("source_files string")

STREAMED_SUMMARY = Layout(
    fields(
        "observation_date date, total_observations bigint, unique_neos bigint,"
        "hazardous_count bigint, non_hazardous_count bigint, sentry_count bigint, non_sentry_count bigint,"
        "closest_approach_km double, farthest_approach_km double, avg_miss_distance_km double,"
        "total_miss_distance_km double,"
        "closest_approach_lunar double, farthest_approach_lunar double, avg_miss_distance_lunar double,"
        "smallest_neo_min_m double, largest_neo_max_m double, avg_diameter_m double, avg_diameter_min_m double,"
        "slowest_velocity_kmh double, fastest_velocity_kmh double, avg_velocity_kmh double,"
        "orbiting_earth_count bigint, orbiting_mars_count bigint"
    ),
    partition_by=(DATE_COLUMN,),
    description="Figures per date for dashboards",
)
DAILY_SUMMARY = replace(
    STREAMED_SUMMARY, fields=STREAMED_SUMMARY.fields + _FINGERPRINT_FIELDS
)
DAILY_SKETCHES = Layout(
    fields(
        "observation_date date, row_count bigint, objects binary, hazardous_objects binary"
    )
    + _FINGERPRINT_FIELDS,
    partition_by=(DATE_COLUMN,),
    description="Mergeable sketches of each date's objects",
)

# Streaming sink tables. `batch_id` is used to roll back the rows of a failed micro-batch.

_BATCH_ID_FIELDS = fields("batch_id bigint")

STREAMED_RECORDS = Layout(
    fields("file_name string, run_date date") + RECORD_FIELDS + _BATCH_ID_FIELDS,
    partition_by=(DATE_COLUMN,),
    cluster_by=CLUSTER_COLUMNS,
    description="Rows of the documents that were picked up as they landed",
)
STREAMED_REJECTS = Layout(
    _REJECT_FIELDS + fields("response_id bigint") + _BATCH_ID_FIELDS,
    partition_by=("run_date",),
    description="Responses, documents and entries that a stream set aside",
)
RELOADED_RECORDS = Layout(
    fields("file_name string, run_date date, response_id bigint")
    + FEED_FIELDS
    + _BATCH_ID_FIELDS,
    partition_by=("run_date",),
    cluster_by=(DATE_COLUMN,),
    description="Rows of the latest fetch of each file, and until a compaction those of earlier fetches",
)
APPLIED_FETCHES = Layout(
    fields("file_name string, run_date date, fetched_at timestamp, response_id bigint")
    + _BATCH_ID_FIELDS,
    partition_by=("run_date",),
    description="Fetches whose rows were loaded, also those without rows",
)
MESSAGE_RECORDS = Layout(
    fields("message_id bigint, approach_no int, published_at timestamp")
    + FEED_FIELDS
    + _BATCH_ID_FIELDS,
    partition_by=(DATE_COLUMN,),
    cluster_by=CLUSTER_COLUMNS,
    description="Rows of the message stream, each message once",
)
MESSAGE_LEDGER = Layout(
    fields("message_id bigint, published_at timestamp, published_on date")
    + _BATCH_ID_FIELDS,
    partition_by=("published_on",),
    description="Messages that were ingested",
)
MESSAGE_QUARANTINE = Layout(
    fields(
        "message_id bigint, published_at timestamp, published_on date, reason string, raw_content string"
    )
    + _BATCH_ID_FIELDS,
    partition_by=("published_on",),
    description="Malformed messages",
)
LATEST_APPROACHES = Layout(
    FEED_FIELDS + fields("message_id bigint, published_at timestamp, approach_no int"),
    partition_by=(DATE_COLUMN,),
    cluster_by=CLUSTER_COLUMNS,
    description="The latest published state of each approach, and until a compaction earlier ones",
)
ALERT_EVIDENCE = Layout(
    fields(
        "neo_id string, observation_date date, message_id bigint, published_at timestamp, distance double"
    ),
    partition_by=(DATE_COLUMN,),
    description="The messages behind each alert; a message can be listed more than once",
)
HAZARD_ALERTS = Layout(
    fields(
        "neo_id string, observation_date date, first_published_at timestamp, last_published_at timestamp,"
        "messages bigint, closest_astronomical double"
    ),
    partition_by=(DATE_COLUMN,),
    description="Close passes of Earth by hazardous objects, one per object and date",
)
DELIVERY_LEDGER = replace(
    MESSAGE_LEDGER, description="Messages that were counted in their quality window"
)
QUALITY_WINDOWS = Layout(
    fields(
        "published_on date, window_start timestamp, deliveries bigint, messages bigint, malformed_messages bigint,"
        "approach_rows bigint, required_rows bigint, negative_rows bigint, diameter_rows bigint"
    ),
    partition_by=("published_on",),
    description="Health of the message stream per window of publication time",
)
WINDOW_INCREMENTS = Layout(
    QUALITY_WINDOWS.fields + _BATCH_ID_FIELDS,
    partition_by=("published_on",),
    description="What each micro-batch added to each quality window",
)
