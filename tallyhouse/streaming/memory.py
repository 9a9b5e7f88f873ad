"""Keep one row per key in Spark's state store, for streams that compare a record with an earlier one."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    left,
    length,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyhouse.operators.frames import union_all

# Keys that differ only in this many trailing characters share a state store entry. IDs issued together then need
# only one state lookup and one Python call, and an entry's size is bounded by the number of possible suffixes.
SHARED_SUFFIX = 4


def with_previous_state(
    stream: DataFrame,
    key: str,
    rank: Column,
    columns: Sequence[str],
    report_unknown: bool = False,
) -> DataFrame:
    """Union each micro-batch with the highest-ranked row from earlier batches for each string ``key`` it contains.

    State rows contain only the key and ``columns``, and are flagged by ``remembered``. A row with a null rank triggers
    a lookup but is never stored. State is read only for the batch's keys, and rows are reduced map-side to the
    highest-ranked one per key, so hot keys do not cause skew.

    With ``report_unknown``, a key with no ranked row in this or any earlier batch emits one unranked row as its state.
    """

    def keep_top_row_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = batch.sort_by([("offered", "descending"), ("rank", "descending")])
            yield ranked.take(
                np.unique(ranked["key"].dictionary_encode().indices, return_index=True)[
                    1
                ]
            )

    def lookup_and_update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_state = json.loads(state.get[0]) if state.exists else {}
        new_state, lookups = dict(previous_state), {}
        for pdf in pdfs:
            for row_key, has_rank, row_rank, row in zip(
                *(pdf[name].tolist() for name in ("key", "offered", "rank", "row"))
            ):
                lookups[row_key] = None if has_rank else row
                if has_rank and (
                    row_key not in new_state or row_rank > new_state[row_key][0]
                ):
                    new_state[row_key] = [row_rank, row]
        if new_state != previous_state:
            state.update((json.dumps(new_state),))
        output_rows = [
            previous_state[row_key][1]
            for row_key in lookups.keys() & previous_state.keys()
        ]
        if report_unknown:
            output_rows += [
                lookups[row_key] for row_key in lookups.keys() - new_state.keys()
            ]
        if output_rows:
            yield pd.DataFrame({"row": output_rows})

    candidates = stream.where(col(key).isNotNull()).select(
        left(col(key), length(key) - SHARED_SUFFIX).alias("stem"),
        col(key).alias("key"),
        rank.isNotNull().alias("offered"),
        coalesce(rank, lit(0)).alias("rank"),
        to_json(struct(key, *columns)).alias("row"),
    )
    state_rows = (
        candidates.mapInArrow(keep_top_row_per_key, candidates.schema.toNullable())
        .groupBy("stem")
        .applyInPandasWithState(
            lookup_and_update_state,
            "row string",
            "rows string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(inline(array(from_json("row", stream.select(key, *columns).schema))))
    )
    return union_all(
        stream.withColumn("remembered", lit(False)),
        state_rows.withColumn("remembered", lit(True)),
    )
