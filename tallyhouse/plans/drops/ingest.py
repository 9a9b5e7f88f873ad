"""Ingestion of raw JSON array files into typed tables.

A file is loaded only if its entire body is a single JSON array of objects. Within a well-formed file, a missing or
wrongly typed field becomes null without affecting the rest of the record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.json_values import (
    allow_duplicate_keys,
    preserve_number_precision,
    parse_records,
)
from tallyhouse.operators.frames import first_matching_label, summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.registry import job
from tallyhouse.sources.feeds import RecordLayout
from tallyhouse.sources.tables import FEED_FILES, FEED_TABLES, SCHEMAS, read_table
from tallyhouse.storage.scratch import materialize_table, resolve_output_folder
from tallyhouse.storage.store import Changes, Store, Table, with_deletions

MANIFEST = Table(
    "manifest",
    "file_id bigint, drop_id bigint, kind string, outcome string, records bigint",
    key=("drop_id", "kind", "file_id"),
)
QUARANTINE = Table(
    "quarantine", "file_id bigint, drop_id bigint, kind string, body string"
)

# Each table uses its feed's schema, with seq replaced by file_id, pos and drop_id.
RECORD_TABLES = {
    kind: Table(
        kind,
        SCHEMAS[table].replace(
            "seq bigint", "file_id bigint, pos bigint, drop_id bigint"
        ),
        key=("file_id", "pos"),
    )
    for kind, table in FEED_TABLES.items()
}


def scan_files(files: DataFrame, kind: str) -> DataFrame:
    """Parse all well-formed files of the given kind into typed records, each with its 1-based ``pos`` in the file."""
    allow_duplicate_keys(files.sparkSession)
    layout = RecordLayout(kind)
    has_decimal_fields = any(
        isinstance(field.dataType, DecimalType) for field in layout.fields.values()
    )
    body = preserve_number_precision(col("body")) if has_decimal_fields else col("body")
    records = _explode_with_position(
        files.filter(col("kind") == kind), parse_records(body, layout.fields)
    )
    return records.select("file_id", "pos", "drop_id", *layout.columns(col("record")))


def open_ingest(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, [MANIFEST, QUARANTINE, *RECORD_TABLES.values()])


def read_loaded_records(store: Store, kind: str) -> DataFrame:
    """Read the typed table for the given feed kind."""
    return store.read(RECORD_TABLES[kind])


def ingest_files(store: Store, files: DataFrame) -> None:
    """Load the files that are not yet in the manifest, in one commit.

    The latest file for each drop and kind replaces the rows from earlier files, even if it is malformed.
    """
    allow_duplicate_keys(store.spark)
    new_files = files.join(store.read(MANIFEST), "file_id", "left_anti")
    if not (store.batches and new_files.isEmpty()):
        store.apply(f"load_{len(store.batches) + 1}", lambda: _load(store, new_files))


def _load(store: Store, new_files: DataFrame) -> Changes:
    parsed = materialize_table(_parse_files(new_files))
    group_cols = ["drop_id", "kind"]
    existing_entries = store.read(
        MANIFEST, parsed.select(*group_cols).distinct()
    ).withColumnRenamed("outcome", "was")
    files = union_all(
        existing_entries, parsed.select("file_id", *group_cols, "records")
    )
    is_known_kind = col("kind").isin(*FEED_TABLES)
    outcome_conditions = {
        "ignored": ~is_known_kind,
        "superseded": col("file_id") < col("newest"),
        "malformed": col("records").isNull(),
    }
    files = join_dimension(
        files, summarise(files, group_cols, newest=F.max("file_id")), group_cols
    )
    classified_files = files.withColumn(
        "outcome", first_matching_label(outcome_conditions, "loaded")
    )
    manifest_upserts = materialize_table(
        classified_files.filter(~col("outcome").eqNullSafe(col("was")))
    )
    files_to_load = parsed.join(
        manifest_upserts.filter(col("outcome") != "loaded"), "file_id", "left_anti"
    )

    def build_record_changes(kind: str) -> DataFrame:
        records = _explode_with_position(
            files_to_load.filter(col("kind") == kind), col(kind)
        )
        superseded_files = manifest_upserts.filter(
            (col("kind") == kind) & (col("was") == "loaded") & (col("records") > 0)
        )
        return with_deletions(
            records.select("file_id", "pos", "drop_id", "record.*"),
            superseded_files.select(
                "file_id", explode(sequence(lit(1), "records")).alias("pos")
            ),
        )

    return {
        MANIFEST: manifest_upserts,
        QUARANTINE: parsed.filter(is_known_kind & col("records").isNull()),
        **{table: build_record_changes(kind) for kind, table in RECORD_TABLES.items()},
    }


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into typed records in a column named after its kind. Only malformed files retain ``body``."""
    layouts = {kind: RecordLayout(kind) for kind in FEED_TABLES}
    fields = sorted({field for layout in layouts.values() for field in layout.fields})
    elements = col("elements")

    def build_typed_records(kind: str) -> Column:
        return when(
            col("kind") == kind,
            transform(elements, lambda record: struct(*layouts[kind].columns(record))),
        )

    return files.withColumn(
        "elements", parse_records(preserve_number_precision(col("body")), fields)
    ).select(
        "file_id",
        "drop_id",
        "kind",
        array_size(elements).alias("records"),
        when(elements.isNull(), col("body")).alias("body"),
        *[build_typed_records(kind).alias(kind) for kind in layouts],
    )


def _explode_with_position(files: DataFrame, records: Column) -> DataFrame:
    exploded = files.select(
        "file_id", "drop_id", posexplode(records).alias("pos", "record")
    )
    return exploded.withColumn("pos", col("pos") + 1)


@job(RECORD_TABLES["orders"].columns)
def feed_orders_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all order files, including superseded ones, into typed rows.

    ``pos`` is the record's position in its file. A field of the wrong JSON type, such as a quoted quantity, is null,
    and dates remain strings.
    """
    return scan_files(read_table(spark, data_dir, FEED_FILES), "orders")


@job(MANIFEST.columns)
def feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new feed files into five typed tables, and return the manifest with each file's outcome.

    A file is ``ignored`` if its kind is unknown, ``superseded`` if its drop has a newer file of that kind,
    ``malformed`` if it cannot be parsed, and otherwise ``loaded``. Malformed files are quarantined with their raw
    body. Runs are incremental and process only files that have arrived since the previous run.
    """
    store = open_ingest(spark, resolve_output_folder(spark, output_dir, "ingest"))
    ingest_files(store, read_table(spark, data_dir, FEED_FILES))
    return store.read(MANIFEST)
