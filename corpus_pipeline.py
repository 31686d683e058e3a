"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the input schema. See each stage's operator for how it handles nulls, duplicate
rows and empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bytetally.llm.decontamination import drop_contaminated
from bytetally.llm.frames import document_key, word_count
from bytetally.llm.mixing import mix_documents
from bytetally.llm.quality import drop_low_quality
from bytetally.llm.queries import (
    SHARDS,
    round_robin_weights,
    record_bytes,
    text_group_key,
)
from bytetally.llm.sharding import assign_shards, write_shards
from bytetally.llm.simhash import drop_near_duplicates
from bytetally.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from bytetally.session import build_session
from bytetally.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or anomalous. Null and empty texts count as too short."""
    return drop_low_quality(docs, LABELS.read(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, from each cluster of exact duplicates, near-duplicates and repeated rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times so that every source, including null, gets its target word share."""
    return mix_documents(
        docs, round_robin_weights(docs), word_count("text"), document_key()
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns. Identical texts are assigned to the same shard."""
    return assign_shards(docs, SHARDS, record_bytes(), text_group_key(), col("doc_id"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into training shards."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, which gets one subfolder per shard",
    )
    args = parser.parse_args(argv)
    write_shards(run(build_session("corpus-pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
