import json
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import assert_true, col, lit, raise_error

from tallyhouse.session import concurrently, setting
from tallyhouse.sources.batches import LOADED_RECORDS, load_batches
from tallyhouse.storage.documents import write_document
from tallyhouse.storage.scratch import (
    materialize,
    materialize_table,
    resolve_output_folder,
    get_scratch_root,
)
from tallyhouse.storage.store import Store, Table, with_deletions
from tallyhouse.storage.versions import publish_table, read_published
from tests.support import create_dataframe, collect_sorted_rows

KEYED_TABLE = Table("keyed", "key string, value bigint", key=("key",))
APPEND_ONLY_TABLE = Table("appended", "seq bigint")


def test_compaction_preserves_upserts_and_deletes(spark, out):
    store = Store(spark, out, [KEYED_TABLE, APPEND_ONLY_TABLE], merge_every=3)
    batches = [
        ([("a", 1), (None, 1), ("b", 1)], []),
        ([(None, 2)], ["a"]),
        ([("c", 3)], ["b"]),
        ([("a", None)], []),
    ]
    expected = {}
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        changes = {
            KEYED_TABLE: with_deletions(
                create_dataframe(spark, KEYED_TABLE.columns, upserts),
                create_dataframe(spark, "key string", zip(deleted_keys)),
            ),
            APPEND_ONLY_TABLE: create_dataframe(
                spark, APPEND_ONLY_TABLE.columns, [(batch_id,)]
            ),
        }
        assert store.apply(str(batch_id), changes.copy)
        expected = {
            key: value
            for key, value in (expected | dict(upserts)).items()
            if key not in deleted_keys
        }
        assert dict(collect_sorted_rows(store.read(KEYED_TABLE))) == expected
    reopened_store = Store(spark, out, [KEYED_TABLE, APPEND_ONLY_TABLE])
    assert collect_sorted_rows(
        reopened_store.read(
            KEYED_TABLE, create_dataframe(spark, "key string", [(None,), ("b",)])
        )
    ) == [(None, 2)]
    assert collect_sorted_rows(reopened_store.read(APPEND_ONLY_TABLE)) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert not any(
        "00000002" in path for path in reopened_store.read(KEYED_TABLE).inputFiles()
    )


def test_compaction_rewrites_only_recent_commits_and_retains_tombstones(spark, out):
    store = Store(spark, out, [KEYED_TABLE], merge_every=2)
    for batch_id in range(1, 8):
        deleted_keys_df = create_dataframe(
            spark, "key string", [("1",)] if batch_id == 5 else []
        )
        store.apply(
            str(batch_id),
            {
                KEYED_TABLE: with_deletions(
                    create_dataframe(spark, KEYED_TABLE.columns, [(str(batch_id), 0)]),
                    deleted_keys_df,
                )
            }.copy,
        )
    assert collect_sorted_rows(store.read(KEYED_TABLE), "key") == list(zip("234567"))
    assert {
        path.split("/batches/")[1][:10] for path in store.read(KEYED_TABLE).inputFiles()
    } == {
        "00000004-4",
        "00000006-2",
        "00000007-1",
    }


def test_table_versions_are_published_atomically(spark, out):
    with pytest.raises(FileNotFoundError):
        read_published(spark, out)
    publish_table(spark.range(1), out)
    with pytest.raises(Exception, match="task lost"):
        publish_table(
            spark.range(2).filter(assert_true(col("id") == 0, "task lost").isNull()),
            out,
        )
    assert collect_sorted_rows(read_published(spark, out)) == [(0,)]
    publish_table(spark.range(5, 6), out)
    assert collect_sorted_rows(read_published(spark, out)) == [(5,)]
    assert sorted(path.name for path in Path(out).iterdir()) == ["v000001", "v000002"]


def test_staged_rows_are_readable_immediately_but_commit_with_their_batch(spark, out):
    store = Store(spark, out, [KEYED_TABLE, APPEND_ONLY_TABLE], merge_every=2)
    rows_before = [("a", 1), ("b", 1)]
    rows_after = [(None, 3), ("a", 2), ("b", 1)]
    store.apply(
        "first",
        {KEYED_TABLE: create_dataframe(spark, KEYED_TABLE.columns, rows_before)}.copy,
    )

    def build_changes(seq_col):
        staged_df = store.stage(
            KEYED_TABLE,
            create_dataframe(spark, KEYED_TABLE.columns, [("a", 2), (None, 3)]),
        )
        assert (
            collect_sorted_rows(store.read(KEYED_TABLE)) == rows_before
            and collect_sorted_rows(store.read(KEYED_TABLE, with_staged=True))
            == rows_after
        )
        return {APPEND_ONLY_TABLE: staged_df.select(seq_col.alias("seq"))}

    with pytest.raises(Exception, match="task lost"):
        store.apply("second", lambda: build_changes(raise_error("task lost")))
    assert (
        collect_sorted_rows(
            Store(spark, out, [KEYED_TABLE, APPEND_ONLY_TABLE]).read(KEYED_TABLE)
        )
        == rows_before
    )
    with pytest.raises(RuntimeError, match="while a batch is being applied"):
        build_changes(col("value"))
    store.apply("second", lambda: build_changes(col("value")))
    assert collect_sorted_rows(
        store.read(KEYED_TABLE)
    ) == rows_after and collect_sorted_rows(store.read(APPEND_ONLY_TABLE)) == [
        (2,),
        (3,),
    ]


def test_batch_commit_is_atomic_and_idempotent(spark, out):
    store = Store(spark, out, [KEYED_TABLE, APPEND_ONLY_TABLE])
    valid_changes = {
        KEYED_TABLE: create_dataframe(spark, KEYED_TABLE.columns, [("a", 1)]),
        APPEND_ONLY_TABLE: create_dataframe(spark, APPEND_ONLY_TABLE.columns, [(1,)]),
    }
    with pytest.raises(Exception, match="task lost"):
        store.apply(
            "b",
            lambda: valid_changes
            | {
                APPEND_ONLY_TABLE: spark.range(1).select(
                    raise_error("task lost").alias("seq")
                )
            },
        )
    assert not list(Path(out).iterdir()) and store.read(KEYED_TABLE).isEmpty()
    assert store.apply("b", valid_changes.copy)
    assert not Store(spark, out, [KEYED_TABLE, APPEND_ONLY_TABLE]).apply(
        "b", valid_changes.copy
    )
    with pytest.raises(ValueError):
        store.apply("../elsewhere", valid_changes.copy)


def test_load_batches_covers_full_seq_range_and_loads_incrementally(spark, out):
    seq_rows = [(-(2**63),), (-1,), (0,), (2**63 - 2,), (2**63 - 1,)]
    for source_rows, expected_commits in [
        (seq_rows[:4], 3),
        (seq_rows[:4], 3),
        (seq_rows, 4),
        (seq_rows[:1], 4),
    ]:
        store = Store(spark, out, [APPEND_ONLY_TABLE, LOADED_RECORDS])
        load_batches(
            store,
            [create_dataframe(spark, APPEND_ONLY_TABLE.columns, source_rows)],
            lambda _, batch_df: {APPEND_ONLY_TABLE: batch_df},
        )
        assert len(store.batches) == expected_commits
    assert collect_sorted_rows(store.read(APPEND_ONLY_TABLE)) == seq_rows


def test_batch_cleans_up_materialized_scratch_files(spark, out):
    scratch_files = []

    def build_changes():
        dfs = concurrently(
            spark,
            lambda materialize_fn: materialize_fn(spark.range(3).toDF("seq")),
            [materialize, materialize_table],
        )
        scratch_files.extend(
            Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs
        )
        assert all(file.exists() for file in scratch_files)
        return {APPEND_ONLY_TABLE: dfs[0]}

    store = Store(spark, out, [KEYED_TABLE, APPEND_ONLY_TABLE])
    store.apply("only", build_changes)
    assert (
        store.read(APPEND_ONLY_TABLE).count() == 3 and store.read(KEYED_TABLE).isEmpty()
    )
    assert not any(file.parent.parent.exists() for file in scratch_files)


@pytest.mark.parametrize("wanted", [0, 1, 37, 700])
def test_pruned_read_returns_all_requested_keys(spark, out, wanted):
    rows = [(None, -1), *[(str(i), i) for i in range(3000)]]
    store = Store(spark, out, [KEYED_TABLE])
    store.apply(
        "all", {KEYED_TABLE: create_dataframe(spark, KEYED_TABLE.columns, rows)}.copy
    )
    expected = dict(rows[::4][:wanted])
    assert (
        dict(
            collect_sorted_rows(
                store.read(
                    KEYED_TABLE,
                    create_dataframe(spark, "key string", zip([*expected, "absent"])),
                )
            )
        )
        == expected
    )


def test_write_document_preserves_order_across_partitions(spark, tmp_path):
    entries_df = spark.range(1, 5001).select(
        col("id").alias("pos"), "id", lit("two\nlines").alias("text")
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        write_document(
            spark,
            {"outer": {"long": entries_df, "none": entries_df.limit(0)}},
            str(tmp_path / "doc.json"),
        )
    expected = [{"id": entry_id, "text": "two\nlines"} for entry_id in range(1, 5001)]
    assert json.loads((tmp_path / "doc.json").read_text()) == {
        "outer": {"long": expected, "none": []}
    }


def test_output_folder_defaults_to_checkpoint_dir(spark):
    assert resolve_output_folder(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
