"""Helpers for passing texts to tasks as bounded chunks of bytes and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.llm.ragged import RaggedArray

# Processing a chunk takes about 20x its size in memory. Larger chunks are worth that cost when each distinct word
# is processed only once.
CHUNK_BYTES = 1 << 20
LARGE_CHUNK_BYTES = 4 << 20
SPACE = 0x20
WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a table from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes. Null becomes empty, and malformed bytes become the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).cast(
        "binary"
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (as bytes), dropping rows with a null id."""
    texts = documents.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return texts.filter(F.col("doc_id").isNotNull())


def portions(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield a task's rows and their ``text`` in chunks of about ``chunk_bytes``, without splitting any text."""
    for batch in batches:
        for rows, texts in RaggedArray.of_binary(batch["text"]).portions(chunk_bytes):
            yield batch[rows], texts


def map_texts(
    func: Callable[[RaggedArray], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column computed by applying ``func`` to each chunk of texts, in a batch or streaming DataFrame."""

    @F.arrow_udf(result_type)
    def map_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts)
                for _, texts in RaggedArray.of_binary(column).portions(chunk_bytes)
            ]
        )

    return map_batch(text_bytes())


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def words(
    texts: RaggedArray, translation: bytes = make_translation_table(WHITESPACE)
) -> tuple[RaggedArray, np.ndarray]:
    """Translate and tokenize the texts. Return the words, each with a trailing space, and each text's offset into them."""
    terminated = texts.ended_with(SPACE)
    translated = np.frombuffer(
        terminated.values.tobytes().translate(translation), np.uint8
    )
    in_word = translated != SPACE
    after_word = np.roll(in_word, 1)
    text_offsets = np.searchsorted(
        np.flatnonzero(after_word & ~in_word), terminated.offsets
    )
    word_bytes = translated[in_word | after_word]
    return (
        RaggedArray(word_bytes, np.append(0, np.flatnonzero(word_bytes == SPACE) + 1)),
        text_offsets,
    )
