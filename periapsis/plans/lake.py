"""Raw lake jobs: landing, validating, versioning and archiving feed documents.

Landing is append-only. A replaced document stays in its tier and gets a tombstone in the small `superseded`
table, so readers filter it out until `purge` deletes it. Each landing has a sequential ID and becomes visible
only once its "done" marker is written, so an interruption at any point leaves the previous documents current.
"""

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.dates import collect_distinct_dates, is_in_dates
from periapsis.operators import feed, responses, versions
from periapsis.operators.keyed import (
    with_hash_join_hint,
    get_latest_per_key,
    lookup,
    filter_by_keys,
)
from periapsis.session import run_concurrently
from periapsis.sources import files
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DOCUMENT_COPY_KEY = ["file_name", "landing"]


def list_run_dates(warehouse: Warehouse) -> list[date]:
    """Return the dates that have current documents in the lake or its archive."""
    stored_dates = warehouse.lake.dates() | warehouse.archive.dates()
    possibly_stale_dates = stored_dates & _get_possibly_stale_dates(warehouse)
    confirmed_dates = (
        collect_distinct_dates(
            read_documents(warehouse, possibly_stale_dates), "run_date"
        )
        if possibly_stale_dates
        else set()
    )
    return sorted(stored_dates - possibly_stale_dates | confirmed_dates)


def read_documents(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Read the current documents for `days` (default: all), each with its `tier`: 'standard' or 'archive'."""
    standard_dates = warehouse.lake.dates()
    archived_dates = warehouse.archive.dates()
    days = standard_dates | archived_dates if days is None else set(days)
    stored = warehouse.lake.read_dates(days).withColumn("tier", F.lit("standard"))
    if days & archived_dates:
        archived = warehouse.archive.read_dates(days - standard_dates)
        # An interrupted archive job can leave a document in both tiers.
        if overlapping_dates := days & archived_dates & standard_dates:
            lake_copies = warehouse.lake.read_dates(overlapping_dates)
            archived = archived.unionByName(
                _exclude_copies(
                    warehouse.archive.read_dates(overlapping_dates), lake_copies
                )
            )
        stored = stored.unionByName(archived.withColumn("tier", F.lit("archive")))
    return _filter_current_documents(warehouse, stored, days)


def upsert_documents(warehouse: Warehouse, documents: DataFrame) -> None:
    """Upsert documents by file name across all dates and tiers. File names must be unique within `documents`.

    No stored document is read or rewritten.
    """
    landing_id = len(_list_landing_ids(warehouse, "begun")) + 1
    new_documents = documents.withColumn("landing", F.lit(landing_id))

    def append_documents() -> None:
        warehouse.lake_index.append(
            new_documents.select("run_date", *DOCUMENT_COPY_KEY), rebalance=False
        )
        warehouse.lake.append(new_documents)

    def mark_superseded() -> None:
        superseded = get_latest_per_key(
            filter_by_keys(committed_index, documents, "file_name"),
            ["file_name"],
            ["landing"],
        )
        warehouse.superseded.append(
            superseded.withColumn("replaced_by", F.lit(landing_id))
        )

    _write_landing_marker(warehouse, landing_id, "begun")
    committed_index = warehouse.lake_index.read().filter(
        ~F.col("landing").isin(_get_unfinished_landing_ids(warehouse))
    )
    run_concurrently(
        warehouse.spark,
        *(
            [append_documents, mark_superseded]
            if landing_id > 1
            else [append_documents]
        ),
    )
    _write_landing_marker(warehouse, landing_id, "done")


def purge(warehouse: Warehouse, days: Collection[date]) -> None:
    """Reclaim storage for `days` by deleting superseded documents and those from unfinished landings."""
    finish_purge(warehouse)
    possibly_stale_dates = set(days) & _get_possibly_stale_dates(warehouse)
    for tier in (warehouse.lake, warehouse.archive):
        if possibly_stale_dates & tier.dates():
            copies = tier.read_dates(possibly_stale_dates).select(
                "run_date", *DOCUMENT_COPY_KEY
            )
            stale_copies = copies.join(
                _filter_current_documents(warehouse, copies, possibly_stale_dates),
                DOCUMENT_COPY_KEY,
                "left_anti",
            )
            tier.rewrite(
                collect_distinct_dates(stale_copies, "run_date"),
                lambda stored: _filter_current_documents(
                    warehouse, stored, possibly_stale_dates
                ),
            )
    warehouse.superseded.drop_dates(possibly_stale_dates)


def finish_purge(warehouse: Warehouse) -> None:
    """Complete a purge that was interrupted while replacing files. Until then, its dates may be missing documents."""
    warehouse.lake.finish_rewrite()
    warehouse.archive.finish_rewrite()


def land_responses(warehouse: Warehouse, fetched: DataFrame) -> None:
    """Land the latest valid response for each file, and record in `unlanded_responses` why the others were skipped.

    The latest responses are selected from file names and timestamps alone; their payloads are retrieved afterwards.
    """
    with ScratchDirectory(warehouse.spark) as scratch:
        validated = scratch.keep(responses.validate_responses(fetched).drop("payload"))
        latest_responses = fetched.join(
            with_hash_join_hint(
                responses.get_latest_valid_responses(validated).select("response_id")
            ),
            "response_id",
            "left_semi",
        )
        documents = scratch.keep(
            latest_responses.drop("http_status").withColumnRenamed(
                "fetched_at", "landed_at"
            )
        )

        def record_skipped_responses() -> None:
            skipped = responses.get_skipped_responses(validated, documents)
            warehouse.unlanded_responses.replace_dates(
                skipped, collect_distinct_dates(validated, "run_date")
            )

        run_concurrently(
            warehouse.spark,
            lambda: upsert_documents(warehouse, documents),
            record_skipped_responses,
        )


def quarantine_rejects(
    warehouse: Warehouse, parsed: DataFrame, days: Collection[date]
) -> None:
    """Replace the quarantine partitions for `days` with the malformed input in the `parsed` documents."""
    warehouse.feed_quarantine.drop_dates(days)
    warehouse.feed_quarantine.append(feed.select_rejects(parsed))


def record_versions(
    warehouse: Warehouse, documents: DataFrame, fetched: DataFrame
) -> None:
    """Append new versions to each file's history, first from `documents` and then from the valid responses."""
    history = warehouse.raw_versions
    landed = documents.selectExpr(
        "file_name",
        "run_date",
        "NULL AS response_id",
        "landed_at AS valid_from",
        "payload",
    )

    def build_candidates(responses_df: DataFrame) -> DataFrame:
        fetches = responses_df.select(
            "file_name", "run_date", "response_id", "fetched_at", "payload"
        )
        return landed.union(fetches).withColumn("digest", F.sha2("payload", 256))

    with ScratchDirectory(warehouse.spark) as scratch:
        candidates = build_candidates(
            responses.filter_valid_responses(responses.validate_responses(fetched))
        )
        new_versions = scratch.keep(
            versions.detect_new_versions(candidates, history.read(), scratch)
        )
        candidates_with_size = build_candidates(fetched).withColumn(
            "payload_bytes", F.octet_length("payload")
        )
        history.append(
            lookup(
                candidates_with_size,
                with_hash_join_hint(new_versions),
                ["file_name", "response_id"],
                "inner",
            )
        )


def archive(warehouse: Warehouse, as_of: date, keep_days: int = 30) -> list[date]:
    """Move partitions dated more than `keep_days` before `as_of` to the archive and return their dates.

    Superseded documents are purged first. A partition is dropped from the lake only once it is fully
    archived, and a retry after an interruption appends only the missing documents.
    """
    dates_to_archive = sorted(
        day for day in warehouse.lake.dates() if day < as_of - timedelta(days=keep_days)
    )

    def get_unarchived_documents() -> DataFrame:
        new_dates = set(dates_to_archive) - warehouse.archive.dates()
        resumed_dates = set(dates_to_archive) & warehouse.archive.dates()
        remaining = _exclude_copies(
            warehouse.lake.read_dates(resumed_dates),
            warehouse.archive.read_dates(resumed_dates),
        )
        return warehouse.lake.read_dates(new_dates).unionByName(remaining)

    if dates_to_archive:
        warehouse.archive.recover_dates()
        purge(warehouse, dates_to_archive)
        warehouse.archive.append(get_unarchived_documents())
        if not get_unarchived_documents().isEmpty():
            raise RuntimeError(
                "The archive lacks documents of the lake, so none were removed from it."
            )
        warehouse.lake.drop_dates(dates_to_archive)
        log.info(
            "Archived %d days, through %s.", len(dates_to_archive), dates_to_archive[-1]
        )
    return dates_to_archive


def build_tier_report(warehouse: Warehouse) -> DataFrame:
    """Return the document count and total payload bytes per run date and storage tier."""
    size_aggs = F.count("*").alias("documents"), F.sum(F.octet_length("payload")).alias(
        "payload_bytes"
    )
    return read_documents(warehouse).groupBy("run_date", "tier").agg(*size_aggs)


def _filter_current_documents(
    warehouse: Warehouse, stored: DataFrame, days: Collection[date]
) -> DataFrame:
    """Return the `stored` documents for `days` that are committed and not superseded by a committed landing."""
    unfinished_ids = _get_unfinished_landing_ids(warehouse)
    committed = stored.filter(~F.col("landing").isin(unfinished_ids))
    affected_dates = warehouse.superseded.dates() & set(days)
    if not affected_dates:
        return committed
    superseded = warehouse.superseded.read_dates(affected_dates).filter(
        ~F.col("replaced_by").isin(unfinished_ids)
    )
    is_affected = is_in_dates("run_date", affected_dates)
    return committed.filter(~is_affected).unionByName(
        _exclude_copies(committed.filter(is_affected), superseded)
    )


def _exclude_copies(documents: DataFrame, copies: DataFrame) -> DataFrame:
    return documents.join(
        with_hash_join_hint(copies.select(*DOCUMENT_COPY_KEY)),
        DOCUMENT_COPY_KEY,
        "left_anti",
    )


def _get_possibly_stale_dates(warehouse: Warehouse) -> set[date]:
    """Return the dates that may hold superseded or uncommitted documents. Landings index their dates before writing."""
    dates = warehouse.superseded.dates()
    if unfinished_ids := _get_unfinished_landing_ids(warehouse):
        dates |= collect_distinct_dates(
            warehouse.lake_index.read().filter(F.col("landing").isin(unfinished_ids)),
            "run_date",
        )
    return dates


def _list_landing_ids(warehouse: Warehouse, state: str) -> set[int]:
    return set(
        map(
            int,
            files.list_names(
                warehouse.spark, f"{warehouse.location}/_landings/{state}"
            ),
        )
    )


def _get_unfinished_landing_ids(warehouse: Warehouse) -> set[int]:
    return _list_landing_ids(warehouse, "begun") - _list_landing_ids(warehouse, "done")


def _write_landing_marker(warehouse: Warehouse, landing_id: int, state: str) -> None:
    files.write_text(
        warehouse.spark, f"{warehouse.location}/_landings/{state}/{landing_id}", ""
    )
