"""Change data capture for feed files: each file is diffed against the previous file of the same drop and kind.

Runs are incremental and parse only new files and the files adjacent to them. A late-arriving file is inserted in
``file_id`` order, and the changes logged for the next file are recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, max_by, posexplode_outer, when

from tallyhouse.functions.json_values import (
    allow_duplicate_keys,
    canonical_json,
    preserve_number_precision,
    is_integer_literal,
    decode_match_key,
    match_key,
    parse_records,
)
from tallyhouse.operators.frames import first_matching_label, summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import max_before, scan
from tallyhouse.operators.ranking import keep_last_by_key
from tallyhouse.registry import job
from tallyhouse.sources.tables import FEED_FILES, read_table
from tallyhouse.storage.scratch import materialize_table, resolve_output_folder
from tallyhouse.storage.store import Changes, Store, Table, with_deletions

FILES = Table(
    "files",
    "drop_id bigint, kind string, file_id bigint, well_formed boolean, previous_file_id bigint",
    key=("drop_id", "kind", "file_id"),
)
CHANGE_COLUMNS = (
    "file_id bigint, id_type string, record_id string, drop_id bigint, kind string, previous_file_id bigint, "
    "outcome string"
)
LOG = Table(
    "changes",
    f"{CHANGE_COLUMNS}, old_record string, new_record string",
    key=("file_id", "id_type", "record_id"),
)

_FILE_SLOT_KEY = ("drop_id", "kind")


def open_change_log(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, [FILES, LOG])


def log_changes(store: Store, files: DataFrame) -> None:
    """Log the changes from unprocessed files in one commit. ``files`` must also include already processed files."""
    new_files = files.join(store.read(FILES), "file_id", "left_anti")
    if not (store.batches and new_files.isEmpty()):
        store.apply(
            f"load_{len(store.batches) + 1}",
            lambda: _diff_files(store, files, new_files),
        )


def replay(change_log: DataFrame) -> DataFrame:
    """Replay the change log to reconstruct the records of the latest well-formed file for each drop and kind."""
    current_records = keep_last_by_key(
        change_log, [*_FILE_SLOT_KEY, "id_type", "record_id"], "file_id"
    ).filter(col("outcome") != "removed")
    return current_records.select(
        *_FILE_SLOT_KEY, "id_type", "record_id", col("new_record").alias("record")
    )


def _diff_files(store: Store, files: DataFrame, new_files: DataFrame) -> Changes:
    records = materialize_table(_parse_records(new_files))
    new_entries = records.filter("place IS NULL OR place = 0").selectExpr(
        "file_id", *_FILE_SLOT_KEY, "well_formed", "true AS is_new"
    )
    existing_entries = store.read(
        FILES, new_entries.select(*_FILE_SLOT_KEY).distinct()
    ).withColumnRenamed("previous_file_id", "was")
    previous_file_id = max_before(when(col("well_formed"), col("file_id")))
    file_history = scan(
        union_all(existing_entries, new_entries),
        _FILE_SLOT_KEY,
        ["file_id"],
        previous_file_id=previous_file_id,
    )
    file_upserts = materialize_table(
        file_history.filter(
            col("is_new") | ~col("was").eqNullSafe(col("previous_file_id"))
        )
    )
    diff_sources = file_upserts.filter("well_formed").withColumn(
        "source", explode(array("file_id", "previous_file_id"))
    )
    if store.batches:
        adjacent_file_ids = diff_sources.select(
            col("source").alias("file_id")
        ).subtract(new_entries.select("file_id"))
        records = union_all(
            records,
            _parse_records(
                files.join(materialize_table(adjacent_file_ids), "file_id", "left_semi")
            ),
        )
    records = (
        records.dropna(subset="id_type")
        .drop(*_FILE_SLOT_KEY, "well_formed")
        .withColumnRenamed("file_id", "source")
    )
    record_pairs = summarise(
        join_dimension(records, diff_sources, "source", "left"),
        [*LOG.key, *_FILE_SLOT_KEY, "previous_file_id"],
        old_record=max_by(
            "record", when(col("source") != col("file_id"), col("place"))
        ),
        new_record=max_by(
            "record", when(col("source") == col("file_id"), col("place"))
        ),
    )
    old_record = col("old_record")
    new_record = col("new_record")
    outcome = first_matching_label(
        {
            "added": old_record.isNull(),
            "removed": new_record.isNull(),
            "changed": old_record != new_record,
        }
    )
    changes = materialize_table(
        record_pairs.withColumn("outcome", outcome).dropna(subset="outcome")
    )
    existing_changes = store.read(
        LOG, file_upserts.filter("is_new IS NULL").select("file_id")
    )
    stale_changes = existing_changes.join(changes, list(LOG.key), "left_anti")
    return {
        FILES: file_upserts,
        LOG: with_deletions(changes, stale_changes.select(*LOG.key)),
    }


def _parse_records(files: DataFrame) -> DataFrame:
    """Parse files into canonical JSON records with ids. A file with no records yields one row with a null ``place``."""
    allow_duplicate_keys(files.sparkSession)
    parsed = files.withColumn(
        "records", parse_records(preserve_number_precision(col("body")))
    )
    exploded = parsed.withColumn("well_formed", col("records").isNotNull()).select(
        "file_id",
        *_FILE_SLOT_KEY,
        "well_formed",
        posexplode_outer("records").alias("place", "record"),
    )
    id_value = col("record")["id"]
    id_type = first_matching_label(
        {
            "string": match_key(id_value).startswith('"'),
            "number": is_integer_literal(id_value),
        }
    )
    return exploded.withColumns(
        {
            "id_type": id_type,
            "record_id": decode_match_key(match_key(id_value)),
            "record": canonical_json(col("record")),
        }
    )


@job(CHANGE_COLUMNS)
def feed_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the records added, removed or changed by each feed snapshot, and return the full change log.

    Files of any kind are diffed if they are a single JSON array of objects. Records are keyed by a string or integer
    id and deduplicated within a file, keeping the last. They are compared as JSON values, so formatting and field order
    are ignored, but a missing field differs from null. The stored log also includes each change's old and new record.
    """
    store = open_change_log(
        spark, resolve_output_folder(spark, output_dir, "change-log")
    )
    log_changes(store, read_table(spark, data_dir, FEED_FILES))
    return store.read(LOG)
