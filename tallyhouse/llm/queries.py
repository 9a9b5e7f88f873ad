"""Queries that run each corpus operator, with its production settings, on the full tables in a folder."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    concat,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import chat
from tallyhouse.llm.arrays import pieces
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.mixing import cycling_weights, plan_mix
from tallyhouse.llm.quality_classifier import fit_grader, grade_documents
from tallyhouse.llm.quality_rules import BASE_MEASURES, apply_rules
from tallyhouse.llm.segmentation import Unigrams
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.tables import read_corpus
from tallyhouse.llm.token_shards import read_shards, write_shards
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_WORDS,
    UrlClassifier,
    UrlRule,
    classify_urls,
    label_by_keywords,
)
from tallyhouse.llm.warc import scan_archives, write_archives
from tallyhouse.storage.scratch import resolve_output_folder

MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_COPIES = 2

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus.

    Source weights cycle through 3, 1 and 2, and each document is sampled at most twice.
    """
    plan = plan_mix(
        read_corpus(spark, data_dir, "documents"),
        cycling_weights(MIX_WEIGHTS),
        MIX_SHARE,
        MIX_MAX_COPIES,
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to a classifier on the URL's words.

    Names are segmented using word counts from the pages' text. The classifier is trained on labels from hosts that
    contain a blocked keyword.
    """
    pages = read_corpus(spark, data_dir, "pages")
    unigrams = Unigrams.fit(
        pages.select(regexp_replace("html", "<[^<>]*>", " ").alias("text")),
        BLOCKED_WORDS,
    )
    return classify_urls(
        pages, URL_RULES, UrlClassifier.fit(label_by_keywords(pages), unigrams)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether its top-grade probability is high enough to keep it.

    A labelled document scores one point for good quality and one for being non-toxic, so grades range from 0 to 2.
    """
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    ratings = labels.select(
        "doc_id", (col("quality") + 1 - col("toxic")).alias("grade")
    )
    return grade_documents(docs, fit_grader(docs, ratings), min_grade=2)


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token shards, then read the shards back and list their contents."""
    return export_tokens(read_corpus(spark, data_dir, "documents"), output_dir)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Write shards to a new folder, and return each document's offset, length and checksum as decoded from them."""
    path = resolve_output_folder(docs.sparkSession, output_dir, "tokens")
    write_shards(docs, path, Vocabulary.load(tokenizer, EOS_TOKEN_ID))
    return read_shards(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, and list the records found by the corruption-tolerant reader.

    The archives were just written, so any unreadable gap fails the job.
    """
    archives = write_archives(
        read_corpus(spark, data_dir, "pages"),
        resolve_output_folder(spark, output_dir, "warc"),
    )
    error_message = format_string(
        "%s: %s at byte %d", "archive", "gap_reason", "offset"
    )
    records = scan_archives(archives).where(
        assert_true(col("gap_reason").isNull(), error_message).isNull()
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def chat_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all conversations as training text with a loss mask, and return digests of the output."""
    return export_chats(read_corpus(spark, data_dir, "conversations"), output_dir)


def export_chats(turns: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write formatted conversations to a new Parquet folder, then read them back and return sizes and digests.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text under the loss mask.
    """
    path = resolve_output_folder(turns.sparkSession, output_dir, "chats")
    formatted = chat.format_conversations(turns)
    formatted.write.parquet(path)
    stored = turns.sparkSession.read.schema(formatted.schema).parquet(path)
    is_single_part = (col("part") == 0) & (col("n_turns") < chat.TURNS_PER_PART)
    digest_cols = {
        "turns_sha256": sha2("transcript", 256),
        "loss_sha256": sha2("learned", 256),
    }
    single_part = (
        _parse_formatted_chats(stored.where(is_single_part))
        .withColumns(digest_cols)
        .select(*_CHAT_DIGEST_SCHEMA.names)
    )
    multi_part = _parse_formatted_chats(
        stored.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        multi_part.mapInArrow(_digest_batches, from_arrow_schema(_CHAT_DIGEST_SCHEMA))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two word substitutions."""
    return flag_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the prose rules."""
    results = apply_rules(read_corpus(spark, data_dir, "documents"))
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return results.select("doc_id", *BASE_MEASURES, "base_failed", "kept", broken_rules)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, their positions and any differences from the reference text."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component, at Hamming distance <= 2."""
    groups = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _parse_formatted_chats(formatted: DataFrame) -> DataFrame:
    text = col("text")
    loss_text = chat.extract_loss_text(text, col("loss_spans"))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return formatted.withColumns(
        {"turns": chat.parse_turns(text), "learned": loss_text}
    ).select(
        "conv_id",
        size("turns").alias("n_turns"),
        array_join(lines, "").cast("binary").alias("transcript"),
        length("learned").alias("loss_chars"),
        col("learned").cast("binary"),
        length(text).alias("formatted_chars"),
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash the sorted parts of long conversations. Spark's ``sha2`` would need them as one value."""
    parts = (
        part for batch in pieces(batches, "transcript") for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"])
    )
    for chunk in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk), _CHAT_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["transcript"])
        loss_hash.update(part["learned"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
