"""Per-task suffix sorting routines: q-gram bucket assignment and bucket-pointer refinement.

Suffixes only need to be sorted by their first ``length`` bytes; this prefix is called a window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from drawsight.llm.ragged import RaggedArray, run_start_mask

_WORD_BYTES = 8
# Small enough for a block's hashes to fit in the CPU cache.
_BLOCK_WINDOWS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BucketRuns:
    """Runs of consecutive windows in the same bucket, each with its row index, start offset and window count.

    ``periodic`` marks runs in which the bucket's q-gram occurs more than once, so they may contain duplicate windows.
    """

    bucket: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray


def compute_bucket_runs(
    texts: RaggedArray, length: int, qgram_length: int
) -> BucketRuns:
    """Bucket each window by its minimizer, the ``qgram_length``-byte q-gram with the lowest hash (Roberts et al., 2004).

    Equal windows always share a bucket, as they would if bucketed by their first q-gram. With minimizers, adjacent
    windows usually share one too.
    """
    data = np.concatenate([texts.values, np.zeros(length + _WORD_BYTES, np.uint8)])
    blocks = [
        _find_minimizers(data, block_start, length, qgram_length)
        for block_start in range(0, len(texts.values) + 1, _BLOCK_WINDOWS)
    ]
    change_points, positions, hashes = map(np.concatenate, zip(*blocks))
    change_points = change_points[run_start_mask(positions)]
    hashes = hashes[run_start_mask(positions)]

    window_limits = np.maximum(texts.offsets[:-1], texts.offsets[1:] - length + 1)
    boundaries = np.sort(np.concatenate([change_points, texts.offsets, window_limits]))
    boundaries = boundaries[
        run_start_mask(boundaries) & (boundaries <= len(texts.values))
    ]
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts < window_limits[rows]
    buckets = hashes[np.searchsorted(change_points, starts[in_bounds], "right") - 1]
    starts = (starts - texts.offsets[rows])[in_bounds]
    sizes = sizes[in_bounds]
    rows = rows[in_bounds]

    run_offsets = np.flatnonzero(
        run_start_mask(buckets)
        | run_start_mask(rows)
        | run_start_mask(starts // (4 * length))
    )
    merged = RaggedArray(sizes, np.append(run_offsets, len(sizes)))
    return BucketRuns(
        buckets[run_offsets],
        rows[run_offsets],
        starts[run_offsets],
        merged.sums(sizes, np.int64),
        merged.lengths > 1,
    )


def find_unique_windows(segments: RaggedArray, length: int) -> np.ndarray:
    """Return the start positions in ``segments.values`` of the windows that occur exactly once.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are first bucketed by their leading bytes,
    and each points to its bucket's position in the suffix array. Each bucket is then sorted by the pointers ``depth``
    bytes ahead. Those pointers were also just refined, so the depth doubles. A suffix in a singleton bucket is resolved.
    """
    size = len(segments.values)
    depth = min(_WORD_BYTES, length)
    suffix_lengths = np.repeat(segments.offsets[1:], segments.lengths) - np.arange(size)
    data = np.concatenate([segments.values, np.zeros(_WORD_BYTES, np.uint8)])
    pointers = np.zeros(size, np.int64)
    unresolved = np.flatnonzero(suffix_lengths >= depth)
    keys = _pack_prefixes(data, 0, size, depth)[unresolved]
    while True:
        order = np.argsort(keys)
        unresolved = unresolved[order]
        is_bucket_start = run_start_mask(keys[order])
        ranks = np.arange(len(order))
        old_pointers = pointers[unresolved]
        deltas = np.maximum.accumulate(ranks * is_bucket_start) - np.maximum.accumulate(
            ranks * run_start_mask(old_pointers)
        )
        pointers[unresolved] = old_pointers + deltas
        unresolved = unresolved[~(is_bucket_start & np.roll(is_bucket_start, -1))]
        if depth == length:
            break
        offset = min(depth, length - depth)
        depth += offset
        unresolved = unresolved[suffix_lengths[unresolved] >= depth]
        keys = pointers[unresolved] * size + pointers[unresolved + offset]
    is_unique = suffix_lengths >= length
    is_unique[unresolved] = False
    return np.flatnonzero(is_unique)


def extract_slices(
    texts: RaggedArray, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Copy the slice given by ``starts`` and ``lengths`` from each of ``rows``."""
    offsets = texts.offsets[rows] + starts
    buffer = texts.values.tobytes()
    return RaggedArray.of_bytes(
        [
            buffer[start:end]
            for start, end in zip(offsets.tolist(), (offsets + lengths).tolist())
        ]
    )


def _find_minimizers(
    data: np.ndarray, block_start: int, length: int, qgram_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows in one block at which the minimizer changes, with each minimizer's position and hash."""
    size = min(_BLOCK_WINDOWS + length - 1, len(data) - _WORD_BYTES - block_start)
    depth = min(_WORD_BYTES, qgram_length)
    hashes = _mix_hash(_pack_prefixes(data, block_start, size - depth + 1, depth))
    while step := min(depth, qgram_length - depth):
        hashes = _mix_hash(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        depth = depth + step

    position_mask = np.uint64((1 << (_BLOCK_WINDOWS + length).bit_length()) - 1)
    rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - qgram_length + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    change_points = np.flatnonzero(run_start_mask(rolling_min))
    positions = (rolling_min[change_points] & position_mask).astype(np.int64)
    return (
        block_start + change_points,
        block_start + positions,
        hashes[positions].view(np.int64),
    )


def _pack_prefixes(data: np.ndarray, start: int, count: int, depth: int) -> np.ndarray:
    """Pack the first ``depth`` bytes (at most eight) of each of ``count`` suffixes into an integer."""
    return np.ndarray(count, "<u8", data, start, (1,)) & np.uint64((1 << 8 * depth) - 1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values
