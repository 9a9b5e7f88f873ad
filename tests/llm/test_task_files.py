"""Tests for output files when tasks fail and are retried. All texts are synthetic."""

import datetime
import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from tallyhouse.llm import task_files, token_shards, warc
from tallyhouse.llm.queries import EOS_TOKEN_ID, TOKENIZER
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.session import build_session
from tests.llm.support import collect_multiset, generate_text, make_table


def read_task_files(folder, pattern="*"):
    return {
        path.name: path.read_bytes() for path in Path(folder, "files").glob(pattern)
    }


def commit_after_failures(written, path):
    """Commit the manifest, failing each task's first attempt after it has published a file."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                Path(path, "failed").touch()
                raise OSError("executor lost")
            yield batch

    task_files.commit_manifest(
        written.mapInArrow(fail_first_attempt, written.schema), path
    )


def write_twice(scratch):
    """Write and read back token shards and WARC archives, first normally and then with task failures and retries."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    }
    spark = build_session("local[2,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    docs_df = make_table(
        spark,
        "documents",
        [(doc_id, generate_text(doc_id, 20)) for doc_id in range(1500)],
    )
    pages_df = make_table(
        spark,
        "pages",
        [
            (page_id, f"http://a.test/{page_id}", generate_text(page_id % 40))
            for page_id in range(60)
        ],
    )

    def write_and_read_back(folder):
        token_shards.write_shards(
            docs_df, f"{folder}/shards", Vocabulary.load(TOKENIZER, EOS_TOKEN_ID)
        )
        captured_at = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
        archives = warc.write_archives(
            pages_df, f"{folder}/warc", captured_at=captured_at, archive_bytes=3000
        )
        records = collect_multiset(
            warc.scan_archives(archives),
            "page_id",
            "payload_digest",
            "refers_to",
            "gap_reason",
        )
        return {
            "shards": collect_multiset(
                token_shards.read_shards(spark, f"{folder}/shards")
            ),
            "warc": records,
        }

    baseline = write_and_read_back(f"{scratch}/calm")
    token_shards.commit_manifest = warc.commit_manifest = commit_after_failures
    retried = write_and_read_back(f"{scratch}/retried")
    spark.stop()
    return baseline, retried


def test_task_retries_produce_identical_files_and_rows(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        baseline, retried = pool.submit(write_twice, tmp_path).result()
    assert retried == baseline and (
        baseline["shards"].total(),
        baseline["warc"].total(),
    ) == (1500, 60)
    for output in baseline:
        assert (tmp_path / "retried" / output / "failed").exists()
        assert read_task_files(
            tmp_path / "retried" / output, "part-*"
        ) == read_task_files(tmp_path / "calm" / output, "part-*")


def test_failed_task_leaves_no_partial_file(tmp_path):
    def yield_chunks_then_fail():
        yield from [(b"whole file", 1), (b"half", 1)]
        raise OSError("input lost")

    with patch.object(task_files, "TaskContext") as mock_context, pytest.raises(
        OSError, match="input lost"
    ):
        mock_context.get().partitionId.return_value = 3
        list(
            task_files.write_files(
                tmp_path.as_uri(), ".bin", yield_chunks_then_fail(), file_bytes=10
            )
        )
    assert read_task_files(tmp_path) == {"part-0000003-000000.bin": b"whole file"}
