"""Turn raw documents into a filtered, deduplicated, mixed and tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones, and empty input gives empty output.
No stage truncates text, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.llm.mixing import SourceMix
from tierseries.llm.quality_rules import filter_by_rules
from tierseries.llm.queries import (
    MIX_SETTINGS,
    SOURCE_WEIGHTS,
    read_table,
    compute_token_digests,
)
from tierseries.llm.simhash import drop_near_duplicates
from tierseries.llm.suffix_dedup import remove_repeats
from tierseries.scratch import stage_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return filter_by_rules(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the smallest id per group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 200+ bytes, drop documents left empty and update ``n_chars``.

    Duplicate rows match each other, so every copy is dropped if the text is at least that long.
    """
    deduped_df = remove_repeats(docs, min_bytes=200).filter(F.col("text") != "")
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero, one or two times.

    Null is treated as its own source, and duplicate rows are kept or dropped together.
    """
    return SourceMix(docs, SOURCE_WEIGHTS, MIX_SETTINGS).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, plus digests of the ids and decoded text. Null text is treated as empty."""
    return compute_token_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
