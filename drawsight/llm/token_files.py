"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

A corpus folder contains shards, each made up of three little-endian files:

- ``<shard>.tokens``: the concatenated token ids of its documents, as unsigned integers of ``token_bytes`` bytes;
- ``<shard>.offsets``: the start offset of each document plus the end offset of the last one, unsigned 64-bit;
- ``<shard>.docs``: the document ids, signed 64-bit.

The Parquet table ``manifest`` lists the shards with their global document and token offsets. It is written last.
Unlisted files are orphans from failed task attempts and are not part of the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawsight.llm.ragged import RaggedArray, lengths_to_offsets
from drawsight.llm.texts import LARGE_CHUNK_BYTES, select_texts_with_id, portions
from drawsight.llm.tokenizer import Tokenizer, ids_to_binary
from drawsight.sources import files
from drawsight.workspace import CachedBroadcast

SHARD_TOKENS = 1 << 27
_TOKENS_PER_BATCH = 1 << 20
_MANIFEST_SCHEMA = "shard string, first_doc_id bigint, n_docs bigint, n_tokens bigint, token_bytes bigint, serial bigint"


def write(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize all documents, write the token ids in ascending ``doc_id`` order, and return the manifest.

    Each task writes one range partition independently and starts a new shard on reaching ``shard_tokens`` tokens.
    Prefix sums over the shard sizes give the global offsets. Executors access ``folder`` through PyArrow file systems.

    A null or empty text is encoded as just the end token. Rows with a duplicate id are all written, ordered by text.
    Rows with a null id cannot be ordered and are dropped. Raises ``FileExistsError`` if the folder already has a corpus.
    """
    spark = documents.sparkSession
    folder, broadcast_tokenizer = files.qualify_path(spark, folder), CachedBroadcast(
        spark, tokenizer
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = portions(batches, LARGE_CHUNK_BYTES)
        encoded = (
            (rows["doc_id"].to_numpy().copy(), broadcast_tokenizer.value.encode(texts))
            for rows, texts in chunks
        )
        for shard_index, first_chunk in enumerate(encoded):
            shard = _write_shard(folder, chain([first_chunk], encoded), shard_tokens)
            yield pa.RecordBatch.from_pylist([{**shard, "serial": shard_index}])

    sorted_df = (
        select_texts_with_id(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    preceding_window = Window.orderBy("first_doc_id", "serial").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumns(
        {
            "doc_base": F.coalesce(F.sum("n_docs").over(preceding_window), F.lit(0)),
            "token_base": F.coalesce(
                F.sum("n_tokens").over(preceding_window), F.lit(0)
            ),
        }
    )
    if files.has_content(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a tokenized corpus already.")
    manifest_df.drop("serial").write.parquet(f"{folder}/manifest", mode="append")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus manifest, which has one row per shard."""
    return spark.read.parquet(f"{folder}/manifest")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, tokens = open_shard(folder, shard["shard"], shard["token_bytes"])
            for rows, ids in tokens.portions(_TOKENS_PER_BATCH):
                start = shard["token_base"] + tokens.offsets[rows]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "start": start,
                        "n_tokens": ids.lengths,
                        "ids": ids_to_binary(ids),
                    }
                )

    manifest_df = read_manifest(spark, folder)
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def open_shard(
    folder: str, shard: str, token_bytes: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return a shard's document ids and per-document tokens, memory-mapped if local and downloaded otherwise."""
    filesystem, path = _resolve_filesystem(folder)

    def read_array(suffix: str, dtype: DTypeLike) -> np.ndarray:
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        with open_file(f"{path}/{shard}.{suffix}") as source:
            return np.frombuffer(source.read_buffer(), dtype)

    return read_array("docs", "<i8"), RaggedArray(
        read_array("tokens", f"<u{token_bytes}"), read_array("offsets", "<i8")
    )


def _write_shard(
    folder: str, encoded: Iterator[tuple[np.ndarray, RaggedArray]], shard_tokens: int
) -> dict:
    """Write chunks from ``encoded`` until the shard is full. Each attempt uses a unique file name."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    shard_name = uuid.uuid4().hex
    doc_ids = []
    lengths = []
    n_tokens = 0
    with filesystem.open_output_stream(f"{path}/{shard_name}.tokens") as sink:
        for chunk_doc_ids, tokens in encoded:
            sink.write(pa.py_buffer(tokens.values))
            doc_ids.append(chunk_doc_ids)
            lengths.append(tokens.lengths)
            n_tokens += len(tokens.values)
            if n_tokens >= shard_tokens:
                break
    index = {
        "docs": np.concatenate(doc_ids),
        "offsets": lengths_to_offsets(np.concatenate(lengths)),
    }
    for suffix, values in index.items():
        with filesystem.open_output_stream(f"{path}/{shard_name}.{suffix}") as sink:
            sink.write(values.astype("<i8").tobytes())
    return {
        "shard": shard_name,
        "first_doc_id": int(index["docs"][0]),
        "n_docs": len(index["docs"]),
        "n_tokens": n_tokens,
        "token_bytes": tokens.values.itemsize,
    }


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
