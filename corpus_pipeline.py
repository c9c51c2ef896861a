"""Turn raw documents into packed training sequences: filter by language and quality, deduplicate, and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns. Every
stage returns an empty DataFrame for empty input and treats null text as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawsight import cli
from drawsight.llm import language_id, quality_classifier, repeats, simhash
from drawsight.llm.queries import pack_with_checksums
from drawsight.llm.texts import read
from drawsight.workspace import materialize_as_parquet

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently identified as one of the languages in ``lang``."""
    _limit_arrow_batch_size(spark)
    return language_id.filter_identified_languages(docs, language_id.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely low-quality or toxic than good. Keep all if ``sf_dir`` has no labelled documents."""
    _limit_arrow_batch_size(spark)
    grades_df = quality_classifier.grades_from_flags(read(spark, sf_dir, "labels"))
    return quality_classifier.select(
        docs, quality_classifier.fit(read(spark, sf_dir), grades_df)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates. Rows with a null id are dropped."""
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of at least 200 bytes, and drop documents that end up empty."""
    _limit_arrow_batch_size(spark)
    return repeats.deduplicate_substrings(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    _limit_arrow_batch_size(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Workers are reused across stages and retain their peak memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)


if __name__ == "__main__":
    cli.main(available={"run": run})
