"""Exact round-trip tests for Huffman coding and token shards. Shard corruption is simulated."""

import heapq
import io
import os
import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import sizes_to_offsets
from tallyhouse.llm.huffman import Codebook, compute_code_lengths
from tallyhouse.llm.queries import TOKENIZER, export_tokens, token_export
from tallyhouse.llm.tables import read_corpus
from tallyhouse.llm.token_shards import read_frames, read_shards, write_shards
from tallyhouse.llm.tokenizing import Vocabulary, WordTokenCache
from tests.llm.support import (
    collect_multiset,
    edge_case_rows,
    generate_text,
    make_table,
    with_conflicting_columns,
)


def load_tokenizer(name=TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=8), st.integers(3, 5))
@settings(deadline=None)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    valid_codes = (code for code in candidates if sum(2.0**-n for n in code) <= 1)
    assert lengths.max() <= max_bits and sum(2.0 ** -int(n) for n in lengths) == 1
    assert np.dot(counts, lengths) == min(
        np.dot(sorted(counts, reverse=True), code) for code in valid_codes
    )


def test_nonbinding_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1000, 2000)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert counts @ compute_code_lengths(counts, 24) == cost
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 10)


def test_codes_are_canonical():
    encoded = Codebook(np.array([3, 1, 0, 3, 2], np.uint8), 2).encode(
        np.array([1, 4, 0, 3, 4]), np.array([0, 4, 5])
    )
    assert encoded.data.tolist() == [0b0_10_110_11, 0b1_0000000, 0b10_000000]
    assert (encoded.byte_offsets.tolist(), encoded.checkpoints.tolist()) == (
        [0, 2, 3],
        [0, 3, 0],
    )


@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1),
    st.sampled_from([6, 11, 24]),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=60)
def test_encode_decode_round_trip(documents, max_bits, block_size):
    codebook = Codebook(compute_code_lengths(2 ** np.arange(40), max_bits), block_size)
    ids = np.concatenate(documents)
    offsets = sizes_to_offsets(np.array([len(doc) for doc in documents]))
    assert (
        codebook.decode(codebook.encode(ids, offsets), offsets).tolist() == ids.tolist()
    )


def test_block_decodes_independently_of_preceding_bytes():
    ids = np.random.default_rng(0).zipf(1.5, 1000) % 500
    codebook = Codebook(compute_code_lengths(np.bincount(ids), 12), 100)
    encoded = codebook.encode(ids, np.array([0, 1000]))
    encoded.data[: encoded.checkpoints[7] // 8] = 255
    assert (
        codebook.decode_blocks(
            encoded.data, encoded.checkpoints[7:8], np.array([100])
        ).tolist()
        == ids[700:800].tolist()
    )


def test_word_cache_matches_full_text_tokenization():
    tokenizer = load_tokenizer()
    cache = WordTokenCache(tokenizer, "<u2", limit=20)
    fragments = st.text() | st.sampled_from(
        [" ", "\n", "'s", "\u0301", "ΑΣ", "\u00a0", "<|endoftext|>", "word", "1"]
    )
    fragments |= st.text("aZÉßÿµ×.,!? ")

    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    @settings(deadline=None)
    def assert_token_ids_match(texts):
        assert cache.encode(pa.array(texts)).to_pylist() == [
            encode_text(tokenizer, text) for text in texts
        ]

    assert_token_ids_match()


@pytest.mark.parametrize(
    ("name", "end_id", "wordwise"),
    [(TOKENIZER, 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_shards_contain_all_rows_in_doc_id_order(
    spark, tmp_path, name, end_id, wordwise
):
    rows = [
        *edge_case_rows(),
        *[(i * 7 % 900 - 50, generate_text(i, 5)) for i in range(900)],
        *[(3, "same")] * 700,
    ]
    vocabulary = Vocabulary.load(name, end_id)
    tokenizer = load_tokenizer(name)
    output_dir = str(tmp_path / "the ö shards")
    write_shards(
        with_conflicting_columns(make_table(spark, "documents", rows)),
        output_dir,
        vocabulary,
        max_bits=12,
        shard_bytes=1,
    )
    actual = read_shards(spark, output_dir).orderBy("start").collect()
    expected = Counter(
        (doc_id, (*encode_text(tokenizer, text), end_id)) for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
            for row in actual
        )
        == expected
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    shards = [
        io.BytesIO(path.read_bytes())
        for path in sorted(Path(output_dir, "files").iterdir())
    ]
    assert [
        doc_id
        for shard in shards
        for frame in read_frames(shard)
        for doc_id in frame[0].to_pylist()
    ] == sorted_doc_ids
    assert (
        [row.doc_id for row in actual] == sorted_doc_ids
        and len(shards) > 1
        and vocabulary.wordwise == wordwise
    )


def test_detects_corruption_and_refuses_to_overwrite_output(spark, out):
    docs_df = make_table(spark, "documents", [(1, generate_text(1))])
    export_tokens(docs_df, out)
    with pytest.raises(FileExistsError):
        export_tokens(docs_df, out)
    (shard,) = Path(out, "files").iterdir()
    original = shard.read_bytes()
    header = original[: 20 + int.from_bytes(original[16:20], "little")]
    for corrupted, expected_error in [
        (original[:-1] + bytes([original[-1] ^ 1]), "damaged"),
        (header, "number of ids"),
    ]:
        shard.write_bytes(corrupted)
        with pytest.raises(Exception, match=expected_error):
            read_shards(spark, out).collect()


def test_exports_empty_input_and_empty_documents(spark):
    assert export_tokens(make_table(spark, "documents", [])).isEmpty()
    eos_checksum = zlib.crc32(b"\x02\0\0\0")
    exported_df = export_tokens(make_table(spark, "documents", [(2, ""), (1, None)]))
    assert sorted(collect_multiset(exported_df)) == [
        (1, 0, 1, eos_checksum),
        (2, 1, 1, eos_checksum),
    ]


def test_sample_export_matches_reference(spark, sample_dir):
    tokenizer = load_tokenizer()
    start = 0
    expected = []
    for row in read_corpus(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*encode_text(tokenizer, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_multiset(token_export(spark, sample_dir)) == Counter(expected)
