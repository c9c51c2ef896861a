"""Pack tokenized documents into fixed-length training sequences using first-fit decreasing bin packing.

First-fit decreasing is sequential, so chunks are hash-partitioned into groups that are packed independently. Each
group has the same length distribution as the corpus, so it wastes little space beyond its last sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.llm.ragged import RaggedArray, ranges
from drawsight.llm.texts import LARGE_CHUNK_BYTES, select_texts_with_id, portions
from drawsight.llm.tokenizer import ID_TYPE, Tokenizer, ids_to_binary
from drawsight.operators.numbering import with_duplicate_index
from drawsight.workspace import CachedBroadcast

SEQUENCE_LENGTH = 4096
CHUNKS_PER_GROUP = 2048
# Salt the group key to avoid skew if the rows of a single id would fill more than this fraction of a group.
_MAX_SINGLE_ID_FRACTION = 1 / 8


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in. Return the bin index and the item's offset within the bin."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    length: int = SEQUENCE_LENGTH,
    group_pieces: int = CHUNKS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.

    Only documents longer than ``length`` tokens are split, into full-length chunks plus a remainder. Chunks are
    assigned to groups of about ``group_pieces`` by hashing ``seed`` and the chunk key, so the result is independent of
    input partitioning and order. Sequence ids are unique but not consecutive.

    A null or empty text yields one chunk containing the end token. Chunks of equal length are packed in ``doc_id``
    order. Duplicate rows are all packed, and heavily repeated ids are salted across groups. Rows with a null id are
    dropped.
    """
    texts = select_texts_with_id(documents)
    stats_per_id = texts.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("size")
    )
    num_rows, total_bytes, max_rows_per_id = (
        stats_per_id.agg(F.sum("rows"), F.sum("size"), F.max("rows")).fillna(0).first()
    )
    num_groups = max(1, math.ceil((num_rows + total_bytes / length) / group_pieces))
    chunks = _tokenize_and_chunk(
        texts, CachedBroadcast(documents.sparkSession, tokenizer), length
    )

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "start", "ids")),
            ]
        )
        tree = CapacityTree(len(group), length)
        bins, offsets = np.array(
            [tree.place(size) for size in group["length"].to_numpy().tolist()]
        ).T
        group = group.drop_columns("group").append_column(
            "sequence_id", pa.array((key[0].as_py() << 32) + bins)
        )
        return group.append_column("offset", pa.array(offsets))

    keyed_chunks = chunks
    key_columns = ["doc_id", "start"]
    if max_rows_per_id > max(1, _MAX_SINGLE_ID_FRACTION * group_pieces):
        keyed_chunks = with_duplicate_index(chunks, "copy")
        key_columns = [*key_columns, "ids", "copy"]
    with_group = keyed_chunks.select(
        *chunks.columns,
        F.pmod(F.xxhash64(F.lit(seed), *key_columns), F.lit(num_groups)).alias("group"),
    )
    return with_group.groupBy("group").applyInArrow(
        pack_group, f"{chunks.schema.toDDL()},sequence_id bigint,offset bigint"
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into sequences padded to ``length`` ``ids``, with their ``doc_ids`` and ``offsets``."""
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _tokenize_and_chunk(
    texts: DataFrame, broadcast_tokenizer: CachedBroadcast[Tokenizer], length: int
) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text_batch in portions(batches, LARGE_CHUNK_BYTES):
            ids = broadcast_tokenizer.value.encode(text_batch)
            chunk_indices = ranges(
                np.zeros(len(ids), np.int64), -(-ids.lengths // length)
            )
            row_indices = chunk_indices.owners
            starts = chunk_indices.values * length
            chunks = RaggedArray(
                ids.values,
                np.append(ids.offsets[row_indices] + starts, len(ids.values)),
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "start": starts,
                    "length": chunks.lengths,
                    "doc_tokens": ids.lengths[row_indices],
                    "ids": ids_to_binary(chunks),
                }
            )

    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
