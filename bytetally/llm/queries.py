"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    get,
    length,
    lit,
    octet_length,
    xxhash64,
)

from bytetally.llm.decontamination import find_contamination
from bytetally.llm.frames import document_key, with_offsets, word_count
from bytetally.llm.html_extraction import extract_main_text
from bytetally.llm.licenses import scan_licenses
from bytetally.llm.mixing import with_mix
from bytetally.llm.quality import evaluate_quality
from bytetally.llm.sharding import assign_shards
from bytetally.llm.simhash import near_duplicate_groups
from bytetally.llm.tables import BENCHMARK, DOCUMENTS, LABELS, WEB_PAGES
from bytetally.sources.scratch import materialize, new_scratch_path

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def record_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text plus a fixed overhead."""
    return octet_length(_text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def text_group_key() -> Column:
    """Return a hash key that groups identical texts. Null is treated as an empty string."""
    return xxhash64(_text_or_empty())


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` to the sources round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_offsets(sources, [], [col("source").asc_nulls_last()], lit(1))
    return ranked.select(
        "source",
        lit(list(SOURCE_WEIGHTS))[col("offset") % len(SOURCE_WEIGHTS)].alias("weight"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(WEB_PAGES.read(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document contains or references, and the best match with its Dice coefficient."""
    best_match = get("licenses", 0)
    return scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        best_match["license_id"].alias("license_id"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and anomaly score, and whether it passes the quality filter."""
    results = evaluate_quality(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, "anomaly_score", "threshold")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex, and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that each document contains, either verbatim or with minor edits."""
    return find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, capped at three epochs."""
    docs = DOCUMENTS.read(spark, data_dir)
    doc_sizes = materialize(
        docs.select(
            document_key().alias("key"), "source", word_count("text").alias("size")
        )
    )
    return with_mix(
        doc_sizes, round_robin_weights(doc_sizes), col("size"), col("key")
    ).select(
        col("key.id").alias("doc_id"),
        "size",
        "mix.source_size",
        "mix.target",
        (col("size") * col("mix.repeats")).alias("taken"),
        "source",
        "mix.repeats",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of ``SHARDS`` shards of near-equal size, co-locating identical texts.

    ``law`` names the metric that the shards are balanced on. Adding a shard requires a full rebalance
    when balancing by bytes, so ``grown_shard`` is always null.
    """
    doc_sizes = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        text_group_key().alias("group"),
    )
    return assign_shards(
        materialize(doc_sizes), SHARDS, col("size"), col("group"), col("doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
