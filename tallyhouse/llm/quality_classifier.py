"""Document quality grading by ordinal regression on hashed text features.

The model is fitted on a bounded sample of the rated documents, with features computed in Spark. Inference is a
single scan of the full texts with no shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, size, xxhash64

from tallyhouse.llm.arrays import (
    normalize_words,
    hash_strings,
    to_list_array,
    sizes_to_offsets,
    pieces,
    offsets_to_row_indices,
    split_words,
)
from tallyhouse.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from tallyhouse.llm.text import select_keyed_texts
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.ordered import scan, sum_before
from tallyhouse.operators.ranking import keep_first_by_key
from tallyhouse.storage.scratch import materialize_table

FEATURE_BITS = 20
MAX_EXAMPLES = 10_000
MAX_CELLS = 4_000_000

# The first feature indices are reserved for repeated trigrams and word shapes. Words are hashed into the rest.
_REPEATED_TRIGRAM_FEATURE = 0
_SHAPE_TESTS = ("utf8_is_upper", "utf8_is_title", "utf8_is_alpha", "utf8_is_digit")
_NUM_RESERVED_FEATURES = 1 + (256 << len(_SHAPE_TESTS))
_PUNCTUATION_CODES = np.array(
    [byte if byte < 128 and not chr(byte).isalnum() else 0 for byte in range(256)]
)


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_cells: int = MAX_CELLS,
    l1: float = 0.1,
    epochs: int = 12,
) -> OrdinalModel:
    """Fit a model on ``ratings`` of (doc_id, grade), where grades are integers and higher is better.

    Documents are sampled by id hash. To bound the data collected to the driver, the sample has at most
    ``max_examples`` documents and, excluding its last document, ``max_cells`` non-zero features. Ratings with a null
    or an unknown doc_id are dropped. Duplicate ids are reduced to the lowest rating and a single text. If the sample
    has only one grade, the model always predicts it.
    """
    texts = select_keyed_texts(docs)
    labels = ratings.select(
        col("doc_id").cast("bigint"), col("grade").cast("bigint")
    ).dropna()
    labels = summarise(labels, ["doc_id"], grade=F.min("grade")).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = (
        labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").select(
        "draw", "text_hash", "grade", "text"
    )
    schema = "draw bigint, text_hash bigint, grade bigint, features array<int>, values array<float>"
    examples = materialize_table(
        keep_first_by_key(
            examples.mapInArrow(_featurize_batches, schema), "draw", ["text_hash"]
        )
    )
    sizes = scan(
        examples.select("draw", size("features").alias("n")),
        [],
        ["draw"],
        before=sum_before(col("n")),
    )
    cutoff_hash = sizes.filter(col("before") < max_cells).agg(F.max("draw")).first()[0]
    sample = examples.filter(col("draw") <= lit(cutoff_hash)).toArrow().sort_by("draw")
    offsets = sizes_to_offsets(pc.list_value_length(sample["features"]).to_numpy())
    rows = SparseRows(
        offsets,
        *(pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")),
    )
    return fit_ordinal(rows, sample["grade"].to_numpy(), 1 << FEATURE_BITS, l1, epochs)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return doc_id, expected_grade, tail_probability and kept for each row of ``docs``, including duplicates.

    ``tail_probability`` is P(grade >= ``min_grade``), and a document is kept if that is at least
    ``min_probability``. Null or blank texts have no features and are graded by the thresholds alone; long texts are
    not truncated. A model fitted on no ratings returns null scores and keeps every row. Other columns are ignored,
    and empty input gives an empty result.
    """
    texts = select_keyed_texts(docs).drop("text_hash")
    if len(model.grades):
        grade_fn = partial(
            _grade_batches,
            shared=docs.sparkSession.sparkContext.broadcast(tuple(model)),
            grade=min_grade,
        )
        graded = texts.mapInArrow(
            grade_fn, "doc_id bigint, expected_grade double, tail_probability double"
        )
    else:
        graded = texts.selectExpr(
            "doc_id",
            "double(NULL) AS expected_grade",
            "double(NULL) AS tail_probability",
        )
    return graded.withColumn(
        "kept", coalesce(col("tail_probability") >= min_probability, lit(True))
    )


def save_grader(spark: SparkSession, model: OrdinalModel, path: str) -> None:
    """Write the model to a new folder as a single Parquet row."""
    spark.createDataFrame(
        pa.table({name: [values] for name, values in model._asdict().items()})
    ).write.parquet(path)


def load_grader(spark: SparkSession, path: str) -> OrdinalModel:
    model_table = spark.read.parquet(path).toArrow()
    return OrdinalModel(
        *(
            pc.list_flatten(model_table[name]).to_numpy()
            for name in OrdinalModel._fields
        )
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return a sparse feature vector per text, with values ``sqrt(feature count / word count)``.

    Each word contributes the hash of its normalised form, its shape (case and trailing punctuation) and, if it
    starts a trigram seen earlier in the text, the repeated-trigram feature.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    rows = offsets_to_row_indices(offsets)
    word_hashes = hash_strings(normalize_words(encoded.dictionary))
    buckets = _NUM_RESERVED_FEATURES + (
        word_hashes % ((1 << FEATURE_BITS) - _NUM_RESERVED_FEATURES)
    ).view(np.int64)
    row_bits = rows << FEATURE_BITS
    trigram_keys = (
        _find_repeated_trigram_rows(word_hashes[word_ids], rows) << FEATURE_BITS
        | _REPEATED_TRIGRAM_FEATURE
    )
    keys = np.concatenate(
        [
            row_bits | buckets[word_ids],
            row_bits | _word_shape_features(encoded.dictionary)[word_ids],
            trigram_keys,
        ]
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    entry_rows = unique_keys >> FEATURE_BITS
    return SparseRows(
        sizes_to_offsets(np.bincount(entry_rows, minlength=len(texts))),
        (unique_keys & (1 << FEATURE_BITS) - 1).astype(np.int32),
        np.sqrt(counts / np.diff(offsets)[entry_rows], dtype=np.float32),
    )


def _word_shape_features(words: pa.Array) -> np.ndarray:
    last_bytes = pc.binary_slice(words.cast(pa.binary()), -1).buffers()[2]
    shapes = _PUNCTUATION_CODES[np.frombuffer(last_bytes or b"", np.uint8, len(words))]
    for predicate in _SHAPE_TESTS:
        shapes = shapes * 2 + pc.call_function(predicate, [words]).to_numpy(
            zero_copy_only=False
        )
    return 1 + shapes


def _find_repeated_trigram_rows(
    word_hashes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the row index of every trigram that repeats an earlier one in the same row."""
    trigram_hashes = (
        word_hashes[:-2] + 3 * word_hashes[1:-1] + 11 * word_hashes[2:]
    ) >> 24
    sorted_keys = np.sort(
        (rows[:-2] << 40 | trigram_hashes.view(np.int64))[rows[:-2] == rows[2:]]
    )
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        offsets, features, values = extract_text_features(batch["text"])
        featurized = batch.drop_columns("text").append_column(
            "features", to_list_array(features, offsets)
        )
        yield featurized.append_column("values", to_list_array(values, offsets))


def _grade_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, grade: int
) -> Iterator[pa.RecordBatch]:
    model = OrdinalModel(*shared.value)
    for batch in pieces(batches, "text"):
        tails = model.tails(extract_text_features(batch["text"]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "expected_grade": (-np.diff(tails) * model.grades).sum(axis=1),
                "tail_probability": tails[
                    :, np.searchsorted(model.grades, grade)
                ].copy(),
            }
        )
