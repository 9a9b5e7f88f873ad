"""Convert text to token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    pieces,
    split_words,
)
from tallyhouse.llm.text import DOCUMENT_KEY, select_keyed_texts

MAX_CACHED_WORDS = 1_500_000

_WORDWISE_CHUNK_BYTES = 16 << 20
_FULL_TEXT_CHUNK_BYTES = 1 << 18
_ENCODE_BATCH_SIZE = 512
_PROBE_TEXT = " It's\t12 o'clock,  Émile .\r\n\n(so) x\x0b\x0c- "


# A plain word consists of Latin-1 letters, optionally followed by one of these punctuation marks.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_TRAILING_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, its vocabulary size and its end-of-document token id.

    A ``wordwise`` tokenizer splits on whitespace and discards it, so each word can be tokenized independently.
    """

    definition: str
    size: int
    end_id: int
    wordwise: bool

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer file. Only the driver needs it; a bare file name is resolved in ``$TOKENIZER_DIR``."""
        file = Path(path) if os.sep in path else Path(os.environ["TOKENIZER_DIR"], path)
        definition = file.read_text(encoding="utf-8")
        tokenizer = _tokenizer(definition)
        full_text_ids, per_word_ids = (
            _encode(tokenizer, texts).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return cls(
            definition,
            max(end_id, *tokenizer.get_vocab().values()) + 1,
            end_id,
            full_text_ids.equals(per_word_ids),
        )

    @property
    def dtype(self) -> str:
        return "<u2" if self.size <= 1 << 16 else "<u4"


def tokenize(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY`` and ``ids``: its token ids followed by ``end_id``, packed as ``dtype`` bytes.

    The tokenizer adds no special tokens, and neither pads nor truncates. Null text is treated as empty.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    tokenize_partition = partial(
        _tokenize_batches,
        shared=tokenizer_broadcast,
        dtype=vocabulary.dtype,
        end_id=vocabulary.end_id,
        wordwise=vocabulary.wordwise,
    )
    return select_keyed_texts(docs_df).mapInArrow(
        tokenize_partition, "doc_id bigint, text_hash bigint, ids binary"
    )


class WordTokenCache:
    """Caches the token ids of each distinct word, which is many times faster than tokenizing the full text.

    If the tokenizer is case-insensitive and splits off trailing punctuation, plain words are cached in lowercase
    without the punctuation and passed directly to the tokenizer's model. When the cache exceeds ``limit`` words, the
    newer half is evicted, because the words seen first tend to be the most frequent.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str, limit: int = MAX_CACHED_WORDS):
        self._tokenizer = tokenizer
        self._dtype = dtype
        self._limit = limit
        self._spelling = _infer_char_mapping(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = _encode(tokenizer, [], dtype)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        words = dict_encoded.dictionary
        is_plain = self._matches(
            words, f"^{_LETTER_PATTERN}+[{_TRAILING_PUNCTUATION}]?$"
        )
        stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        punctuation = pc.if_else(
            pc.and_(is_plain, pc.not_equal(stripped, words)),
            pc.utf8_slice_codeunits(words, -1),
            "",
        )
        cache_indices = self._recall(
            pa.concat_arrays(
                [pc.if_else(is_plain, pc.utf8_lower(stripped), words), punctuation]
            )
        )
        ids_by_word = _concat_lists(
            self._ids.take(cache_indices.reshape(2, -1).T.ravel()),
            np.arange(len(words) + 1) * 2,
        )
        return _concat_lists(ids_by_word.take(dict_encoded.indices), offsets)

    def _matches(self, words: pa.Array, pattern: str) -> pa.Array:
        return pc.and_(pc.match_substring_regex(words, pattern), bool(self._spelling))

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and adding any uncached words."""
        if len(self._words) > self._limit:
            self._words, self._ids = (
                self._words[: self._limit // 2],
                self._ids[: self._limit // 2],
            )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, new_words = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[num_cached:],
        )
        is_plain = self._matches(new_words, f"^{_LETTER_PATTERN}+$").to_numpy(
            zero_copy_only=False
        )
        new_words = new_words.to_numpy(zero_copy_only=False)
        new_ids = pa.concat_arrays(
            [
                _encode(self._tokenizer, new_words[~is_plain], self._dtype),
                self._by_model(new_words[is_plain]),
            ]
        )
        self._ids = pa.concat_arrays(
            [self._ids, new_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))]
        )
        return dict_encoded.indices.to_numpy()[num_cached:]

    def _by_model(self, words: Iterable[str]) -> pa.ListArray:
        tokenize_word = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        token_ids = []
        offsets = [0]
        for word in words:
            token_ids += map(get_id, tokenize_word(word.translate(self._spelling)))
            offsets.append(len(token_ids))
        return to_list_array(np.array(token_ids, self._dtype), np.array(offsets))


def _infer_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter to its normalized form. Return an empty dict unless probing shows the plain-word fast path is safe."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    letters = "".join(re.findall(_LETTER_PATTERN, bytes(range(256)).decode("latin-1")))
    char_mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in letters}
    supports_fast_path = all(
        pre_tokenize(letters + mark)
        == [letters.lower().translate(char_mapping), *pre_tokenize(mark)]
        for mark in _TRAILING_PUNCTUATION
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        char_mapping
        if supports_fast_path
        and not any(
            re.fullmatch(f"{_LETTER_PATTERN}*[{_TRAILING_PUNCTUATION}]?", token)
            for token in added_tokens
        )
        else {}
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast,
    dtype: str,
    end_id: int,
    wordwise: bool,
) -> Iterator[pa.RecordBatch]:
    # A worker reuses its copy of a broadcast value across tasks, so store the tokenizer and word cache in it.
    worker_state = shared.value
    if "tokenizer" not in worker_state:
        worker_state["tokenizer"] = _tokenizer(worker_state["definition"])
        worker_state["memory"] = WordTokenCache(worker_state["tokenizer"], dtype)
    for batch in pieces(
        batches, "text", _WORDWISE_CHUNK_BYTES if wordwise else _FULL_TEXT_CHUNK_BYTES
    ):
        texts = batch["text"]
        encoded = (
            worker_state["memory"].encode(texts)
            if wordwise
            else _encode(worker_state["tokenizer"], texts.to_pylist(), dtype)
        )
        offsets = encoded.offsets.to_numpy()
        terminated_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        yield batch.select(DOCUMENT_KEY).append_column(
            "ids", to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
        )


def _tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _encode(
    tokenizer: Tokenizer, texts: Iterable[str], dtype: str = "<u4"
) -> pa.ListArray:
    id_arrays, token_counts = [np.empty(0, dtype)], []
    for text_batch in batched(texts, _ENCODE_BATCH_SIZE):
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
        ]
        id_arrays.append(np.fromiter(chain.from_iterable(encoded), dtype))
        token_counts += map(len, encoded)
    return to_list_array(
        np.concatenate(id_arrays), sizes_to_offsets(np.array(token_counts, np.int64))
    )
