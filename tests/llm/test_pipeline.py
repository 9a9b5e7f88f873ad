"""Tests for the pipeline stages, individually and end to end. All texts are synthetic."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.token_shards import read_shards
from tests.llm.support import (
    collect_multiset,
    edge_case_rows,
    generate_text,
    make_table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 25)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), "en", "abc"[doc_id % 3])
        for doc_id in range(90)
    ]
    dirty_rows = [
        (100, generate_text(100).replace(" ", " | ")),
        (101, None),
        (102, generate_text(1, 100)),
        (103, generate_text(2, 100).replace("the", "The").replace(" ", "  ")),
        clean_rows[3],
        (104, f"{generate_text(104)} {BENCHMARK_ITEM}"),
    ]
    make_table(spark, "documents", clean_rows + dirty_rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_table(spark, "benchmark", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, data_dir, out):
    result_df = run(spark, data_dir, out)
    stage_dfs = [spark.read.parquet(f"{out}/{name}") for name, _ in STAGES]
    filtered, deduplicated, decontaminated, mixed, exported = (
        sorted(doc_id for (doc_id,) in collect_multiset(df, "doc_id").elements())
        for df in stage_dfs
    )
    assert filtered == sorted([*range(90), 3, 102, 103, 104])
    assert deduplicated == [*range(90), 104] and decontaminated == list(range(90))
    assert (
        collect_multiset(stage_dfs[3], "source") == {("a",): 60, ("b",): 25, ("c",): 50}
        and max(Counter(mixed).values()) == 2
    )
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs[:4]
    )
    assert exported == mixed and collect_multiset(
        result_df.drop("ids_crc32")
    ) == collect_multiset(read_shards(spark, f"{out}/shards").drop("ids"))


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:-1]])
def test_stage_leaves_retained_edge_case_rows_unchanged(spark, data_dir, stage):
    docs_df = with_conflicting_columns(make_table(spark, "documents", edge_case_rows()))
    result_df = stage(spark, docs_df, data_dir)
    output_rows = collect_multiset(result_df)
    assert (
        result_df.dtypes == docs_df.dtypes
        and output_rows
        and output_rows.keys() <= collect_multiset(docs_df).keys()
    )


def test_final_stage_writes_all_edge_case_rows(spark, data_dir):
    docs_df = with_conflicting_columns(make_table(spark, "documents", edge_case_rows()))
    assert collect_multiset(
        STAGES[-1][1](spark, docs_df, data_dir), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    for name in ("documents", "benchmark"):
        make_table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).isEmpty()


def test_cli_runs_single_job(spark, data_dir, tmp_path, out):
    main(
        [
            "token_export",
            data_dir,
            "--output-dir",
            str(tmp_path / "shards"),
            "--save-as",
            out,
        ]
    )
    assert (
        spark.read.parquet(out).count()
        == read_shards(spark, str(tmp_path / "shards")).count()
        == 96
    )
