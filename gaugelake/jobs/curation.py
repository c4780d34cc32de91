"""Load, repair and correct the curated zone, and quarantine rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from gaugelake.jobs.inserts import find_absent, insert_missing_rows
from gaugelake.operators import mending, quality, zones
from gaugelake.operators.duplicates import CURATED_DEDUP_KEYS
from gaugelake.operators.lookups import join_lookup
from gaugelake.operators.readings import (
    ARRIVAL_ORDER,
    RECORD_ID,
    AnyRules,
    get_valid_readings_by_rule_table,
    get_valid_readings,
)
from gaugelake.operators.reports import sensor_types
from gaugelake.rules import STANDARD_RULES
from gaugelake.sources.lake import Lake
from gaugelake.sources.scratch import cached, materialize
from gaugelake.sources.stored_table import StoredTable

_REBUILT_MARKER = "_REBUILT"


def merge_topic(
    records: DataFrame, zone: StoredTable, rules: AnyRules = STANDARD_RULES
) -> None:
    """Insert valid readings missing from ``zone``, deduplicating by earliest arrival."""
    candidates_df = zones.curated_rows(
        get_valid_readings(records, rules), *ARRIVAL_ORDER
    )
    insert_missing_rows(zone, candidates_df, CURATED_DEDUP_KEYS, ARRIVAL_ORDER)


def repair_from_raw(raw_df: DataFrame, zone: StoredTable) -> DataFrame:
    """Backfill raw readings that are missing from ``zone`` and return the inserted rows."""
    order_cols = ("ingestion_ts", "raw_json")
    decoded_df = zones.curated_rows(zones.get_readable_raw_lines(raw_df), *order_cols)
    with cached(_find_missing_candidates(decoded_df, zone)) as candidates_df:
        missing_df = find_absent(zone, candidates_df, CURATED_DEDUP_KEYS, order_cols)
        restored_df = materialize(missing_df.drop(*order_cols))
    zone.append(restored_df)
    return restored_df


def rebuild_from_raw(lake: Lake, target: StoredTable) -> None:
    """Replay the entire raw zone into ``target``, storing unparseable lines separately.

    Partitions that receive rows are overwritten. Late readings can fall on dates that the raw
    zone no longer fully covers, so ``target`` must be empty or contain only the output of an
    earlier rebuild.
    """
    marker = target.location / _REBUILT_MARKER
    if target.was_added_to() or not (target.is_empty() or marker.exists()):
        raise ValueError(
            f"{target.path} holds rows that a rebuild could destroy; "
            "rebuild to a new root, or repair this zone instead"
        )
    marker.touch()
    decoded_df = zones.decode_raw_lines(lake.raw.read())
    is_unreadable = ~col("is_readable")
    with cached(
        decoded_df.withColumn("raw_json", when(is_unreadable, col("raw_json")))
    ) as cached_df:
        target.replace_folders(zones.curated_rows(cached_df.filter("is_readable")))
        lake.unreadable_raw.replace_folders(cached_df.filter(is_unreadable))


def recompute_anomaly_flags(
    curated: DataFrame, rules_df: DataFrame, target: StoredTable
) -> StoredTable:
    """Recompute anomaly flags with the current rules and write the result to a new ``target`` zone.

    The source zone is not modified, so readers can keep using it until this returns.
    """
    corrected_zone = target.with_columns(is_corrupt="boolean", flag_changed="boolean")
    corrected_zone.create(zones.reflag(curated, rules_df))
    return corrected_zone


def backfill_new_sensors(
    records: DataFrame, rules_df: DataFrame, history: DataFrame, zone: StoredTable
) -> None:
    """Backfill partitions for sensors that have a rule but no rows in ``history``."""
    known_sensors_df = sensor_types(history).withColumnRenamed("sensor_type", "sensor")
    new_rules_df = materialize(rules_df.join(known_sensors_df, "sensor", "left_anti"))
    zone.replace_folders(
        zones.curated_rows(get_valid_readings_by_rule_table(records, new_rules_df))
    )


def quarantine_records(
    records: DataFrame, lake: Lake, rules: AnyRules = STANDARD_RULES
) -> None:
    """Quarantine each suspect record once, with the reason and its original key and payload."""
    # Include the key and payload bytes in the dedup key because folder topics have no offsets.
    dedup_keys = (*ARRIVAL_ORDER, "record_key", "record_value")
    insert_missing_rows(
        lake.quarantine, quality.get_quarantine_records(records, rules), dedup_keys
    )


def replay_quarantine(lake: Lake, rules: AnyRules = STANDARD_RULES) -> DataFrame:
    """Repair quarantined readings, insert the valid ones into the curated zone and return them.

    Rows are stored with their topic partition and offset, so reruns are idempotent while a reading
    that was sent twice is stored twice. The quarantine table is not modified.
    """
    zone = lake.curated.with_columns(**dict.fromkeys(RECORD_ID, "bigint"))
    repaired_df = mending.recover_readings(lake.quarantine.read(), rules)
    recovered_df = materialize(zones.curated_rows(repaired_df, *RECORD_ID))
    insert_missing_rows(zone, recovered_df, (*CURATED_DEDUP_KEYS, *RECORD_ID))
    return recovered_df


def _find_missing_candidates(df: DataFrame, zone: StoredTable) -> DataFrame:
    """Return rows whose dedup key is missing from ``zone``, plus any hash collisions with them.

    Only the keys are cached and compared, since nearly all readings usually exist already.
    """
    key_hash = xxhash64(*CURATED_DEDUP_KEYS).alias("_digest")
    with cached(
        df.select(*dict.fromkeys((*CURATED_DEDUP_KEYS, *zone.partition_by)))
    ) as keys_df:
        missing_hashes_df = materialize(
            find_absent(zone, keys_df, CURATED_DEDUP_KEYS).select(key_hash)
        )
        if missing_hashes_df.isEmpty():
            return df.limit(0)
        hashed_df = df.select("*", key_hash)
        key_hashes_df = keys_df.select(key_hash)
        return join_lookup(
            hashed_df, missing_hashes_df, ["_digest"], "left_semi", key_hashes_df
        ).drop("_digest")
