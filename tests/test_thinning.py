"""Test adaptive downsampling against a sequential reference implementation."""

import random
import subprocess
import sys
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tallyhouse.functions.numbers import MIB
from tallyhouse.functions.sampling import DEFAULT_POLICY, SamplingPolicy
from tallyhouse.operators import thinning, thinning_tasks
from tallyhouse.operators.thinning import downsample_readings
from tallyhouse.plans.telemetry.monitor import monitor_runs
from tallyhouse.session import setting
from tallyhouse.sources.tables import READINGS, RUNS
from tests.support import at, create_dataframe, collect_sorted_rows

# Each row is (elapsed seconds, memory in MiB, CPU percent, whether the reading is sampled).
SAMPLE_TRACE = [
    (0.00, 100, 10, True),
    (0.05, 200, 99, False),
    (0.10, 100, 20, True),
    (9.60, 100, 30, True),
    (10.00, 100, 99, False),
    (10.10, 110, 99, False),
    (10.20, 115, 40, True),
    (59.00, 115, 50, True),
    (60.00, 115, 99, False),
    (64.00, 0, 60, True),
    (69.00, 0, 70, True),
]

SHORT_INTERVAL_POLICY = SamplingPolicy(
    age_limits=(30,), intervals=(8, 20), change_threshold=0.25, min_interval=5
)


def compute_expected_sample_indexes(points, policy):
    """Return the indexes sampled from one run's sorted (time in microseconds, RSS bytes) points."""
    sampled_indexes = [0]
    for index, (time_us, rss_bytes) in enumerate(points):
        last_time_us, last_rss_bytes = points[sampled_indexes[-1]]
        interval = policy.intervals[
            sum(time_us - points[0][0] >= limit for limit in policy.age_limits)
        ]
        if last_rss_bytes == 0 or Fraction(
            abs(rss_bytes - last_rss_bytes), last_rss_bytes
        ) > Fraction(str(policy.change_threshold)):
            interval = max(interval // 2, policy.min_interval)
        if time_us - last_time_us >= interval:
            sampled_indexes.append(index)
    return sampled_indexes


def test_sample_trace_produces_expected_samples_and_run_summary(spark):
    rows = [
        (seq, 1, at(seconds), float(cpu), mib * MIB)
        for seq, (seconds, mib, cpu, _) in enumerate(SAMPLE_TRACE)
    ]
    readings_df = create_dataframe(spark, READINGS, rows)
    assert collect_sorted_rows(downsample_readings(readings_df), "seq") == [
        (seq,) for seq, row in enumerate(SAMPLE_TRACE) if row[-1]
    ]
    runs_df = create_dataframe(
        spark,
        RUNS,
        [(1, "tidy", at(0), at(70.00005), None), (2, "idle", at(1), at(0), "")],
    )
    assert collect_sorted_rows(monitor_runs(runs_df, readings_df)) == [
        (
            1,
            "2025-06-20T12:01:10.000050",
            "tidy",
            70.0,
            40.0,
            70.0,
            75.71,
            115.0,
            7,
            "success",
        ),
        (
            2,
            "2025-06-20T12:00:00.000000",
            "idle",
            -1.0,
            None,
            None,
            None,
            None,
            0,
            "failed: ",
        ),
    ]


@pytest.mark.parametrize(
    ("steps", "sizes", "policy"),
    [
        pytest.param([50_000], [1000], DEFAULT_POLICY, id="steady"),
        pytest.param(
            [0, 40_000, 70_000],
            [1000] * 300 + [0, 900, 1100, 1101],
            DEFAULT_POLICY,
            id="spiky",
        ),
        pytest.param(
            [0] * 2000 + [9_000_000],
            [1000] * 900 + [2000],
            DEFAULT_POLICY,
            id="few distinct times",
        ),
        pytest.param(
            [0, 1, 2], [4, 4, 4, 5, 6], SHORT_INTERVAL_POLICY, id="another policy"
        ),
    ],
)
def test_downsampling_long_run_in_slices_matches_reference(
    spark, monkeypatch, steps, sizes, policy
):
    rng, rows, expected = random.Random(5), [], []
    for run_id, num_readings in enumerate([20_000, 1, 300, 3000]):
        points = [(0, 1000)]
        while len(points) < num_readings:
            points.append((points[-1][0] + rng.choice(steps), rng.choice(sizes)))
        expected += [
            (len(rows) + index,)
            for index in compute_expected_sample_indexes(points, policy)
        ]
        rows += [
            (len(rows) + index, run_id, at(time_us / 1e6), None, rss_bytes)
            for index, (time_us, rss_bytes) in enumerate(points)
        ]
    readings_df = create_dataframe(
        spark, READINGS, rng.sample(rows, len(rows)) + rows[::50]
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 170):
        sampled_df = downsample_readings(readings_df, policy).checkpoint()
    assert collect_sorted_rows(sampled_df, "seq") == expected
    assert (
        collect_sorted_rows(downsample_readings(sampled_df, policy), "seq") == expected
    )
    monkeypatch.setattr(thinning, "SLICES_PER_BLOCK", 6)
    assert (
        collect_sorted_rows(downsample_readings(readings_df, policy), "seq") == expected
    )


STEP_STRATEGY = st.tuples(
    st.integers(0, 7), st.sampled_from([0, 4, 4, 4, 5, 6]), st.integers(0, 9)
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(STEP_STRATEGY, min_size=1, max_size=80), st.integers(1, 12))
def test_first_sample_per_slice_matches_reference_for_any_slice_and_batch_boundaries(
    steps, batch_rows
):
    policy = SHORT_INTERVAL_POLICY
    rule = thinning_tasks.SamplingRule(
        policy.age_limits,
        policy.intervals,
        policy.halved_intervals,
        policy.change_threshold,
    )
    gaps, sizes, split_draws = zip(*steps)
    times = list(accumulate(gaps))
    slice_ids = list(accumulate(int(draw == 0) for draw in split_draws))
    columns = {
        "seq": range(len(steps)),
        "slice": slice_ids,
        "run_start": [times[0]] * len(steps),
    }
    readings_table = pa.table(
        {
            **columns,
            "at": times,
            "rss_bytes": sizes,
            "exit_at": times,
            "exit_bytes": sizes,
        }
    )

    candidates = thinning_tasks.first_candidates(
        rule, ["slice"], readings_table.to_batches(batch_rows)
    )
    first_samples = pa.Table.from_batches(
        thinning_tasks.keep_due(rule, ["run_start"], candidates)
    ).to_pylist()

    sampled_indexes_by_slice = {}
    for index in compute_expected_sample_indexes(list(zip(times, sizes)), policy):
        sampled_indexes_by_slice.setdefault(slice_ids[index], []).append(index)
    expected = [
        (indexes[0], times[indexes[-1]], sizes[indexes[-1]])
        for indexes in sampled_indexes_by_slice.values()
    ]
    assert [
        (sample["seq"], sample["exit_at"], sample["exit_bytes"])
        for sample in first_samples
    ] == expected


def test_task_functions_unpickle_without_package_installed(tmp_path):
    pickled_tasks = cloudpickle.dumps(
        [thinning_tasks.keep_due, thinning_tasks.first_candidates]
    )
    load_script = "import pickle, sys; sys.modules['tallyhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_tasks,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
