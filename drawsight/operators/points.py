"""Rows as points in a feature space, with distributed operations vectorized in NumPy.

Each row stores only its numeric features and the indices of its active one-hot features, and tasks work directly on
this sparse form. The cost per row is therefore independent of the cardinality of the categorical columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from drawsight import workspace
from drawsight.functions.arrays import constant_array
from drawsight.functions.randomness import KeyedRandom
from drawsight.operators.sums import tree_sum

NUMBERS, SLOTS = "_numbers", "_slots"
# Small enough for a batch's distance matrix to fit in the CPU cache.
ROWS_PER_CHUNK = 512


@dataclass(frozen=True)
class PointBatch:
    """A local batch of points.

    ``numbers`` holds the leading numeric features. ``slots`` holds the active one-hot index of each categorical
    column, or ``width`` if there is none.
    """

    numbers: np.ndarray
    slots: np.ndarray
    width: int

    @classmethod
    def of(cls, numbers: pa.Array, slots: pa.Array, width: int) -> PointBatch:
        """Build a batch from the ``NUMBERS`` and ``SLOTS`` columns of ``Points``."""
        flattened = (column.flatten().to_numpy() for column in (numbers, slots))
        return cls(
            *(
                values.reshape(len(numbers), len(values) // max(1, len(numbers)))
                for values in flattened
            ),
            width,
        )

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, rows: slice | np.ndarray) -> PointBatch:
        return PointBatch(self.numbers[rows], self.slots[rows], self.width)

    def dense(self, width: int | None = None) -> np.ndarray:
        """Return a dense matrix, optionally of only the first ``width`` columns. Use for few points or few columns."""
        width = self.width if width is None else width
        matrix = np.zeros((len(self), width + 1))
        matrix[:, : self.numbers.shape[1]] = self.numbers
        np.put_along_axis(matrix, np.minimum(self.slots, width), 1.0, axis=1)
        return matrix[:, :width]

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each point with each row of ``vectors``."""
        by_slot = np.ascontiguousarray(np.vstack([vectors.T, np.zeros(len(vectors))]))
        return self.numbers @ by_slot[: self.numbers.shape[1]] + by_slot.take(
            self.slots.T, axis=0
        ).sum(axis=0)

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the points for each row of ``weights``."""
        if len(weights) >= self.width:
            return weights @ self.dense()
        slots = self.slots.ravel().astype(np.intp)
        num_categorical = self.slots.shape[1]
        sums = np.array(
            [
                np.bincount(slots, row.repeat(num_categorical), self.width + 1)[:-1]
                for row in weights
            ],
            float,
        )
        sums[:, : self.numbers.shape[1]] = weights @ self.numbers
        return sums

    def group_sums(self, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
        """Sum the points by group, for each group ID in ``range(num_groups)``."""
        flat_indices = (
            group_ids[:, None] * np.intp(self.width + 1) + self.slots
        ).ravel()
        sums = (
            np.bincount(flat_indices, minlength=num_groups * (self.width + 1))
            .reshape(num_groups, -1)[:, :-1]
            .astype(float)
        )
        sums[:, : self.numbers.shape[1]] = (
            group_ids == np.arange(num_groups)[:, None]
        ) @ self.numbers
        return sums

    def squared_offsets(
        self, centroids: np.ndarray, assignments: np.ndarray
    ) -> np.ndarray:
        """Return each point's squared distance to its assigned centroid, which is exactly 0 if they coincide."""
        num_numeric = self.numbers.shape[1]
        offsets = self.numbers - centroids[assignments, :num_numeric]
        one_hot_means = centroids[:, num_numeric:]
        active_terms = (
            1 - 2 * centroids[assignments[:, None], self.slots % self.width]
        ) * (self.slots < self.width)
        return np.vecdot(offsets, offsets) + np.maximum(
            np.vecdot(one_hot_means, one_hot_means)[assignments]
            + active_terms.sum(axis=1),
            0,
        )

    def squared_distances(
        self, others: PointBatch, repeatable: bool = False
    ) -> np.ndarray:
        """Return pairwise squared distances to ``others``. Unless ``repeatable``, rounding depends on row position."""
        scaled = -2 * others.numbers
        distances = (
            np.matvec(scaled, self.numbers) if repeatable else self.numbers @ scaled.T
        )
        distances += self.squared_norms()[:, None]
        distances += others.squared_norms()
        if self.slots.size:
            match_counts = np.zeros(
                distances.shape, np.min_scalar_type(2 * self.slots.shape[1])
            )
            for left, right in zip(
                self.slots.T,
                np.where(others.slots < self.width, others.slots, -1).T.copy(),
            ):
                match_counts += left[:, None] == right
            distances -= 2 * match_counts
        return np.maximum(distances, 0, out=distances)

    def squared_norms(self) -> np.ndarray:
        """Return each point's squared L2 norm."""
        return np.vecdot(self.numbers, self.numbers) + (self.slots < self.width).sum(
            axis=1
        )


@dataclass(frozen=True)
class Points:
    """Rows with a unique ``key``, leading numeric features in ``NUMBERS`` and active one-hot indices in ``SLOTS``.

    A slot equal to ``width`` means that no feature is active.
    """

    rows: DataFrame
    width: int
    key: str = "id"

    @classmethod
    def from_columns(cls, rows: DataFrame, feature_columns: Sequence[str]) -> Points:
        """Build points from the given double-typed feature columns."""
        point_columns = {
            NUMBERS: F.array(*feature_columns),
            SLOTS: F.array().cast("array<int>"),
        }
        return cls(rows.withColumns(point_columns), len(feature_columns))

    @contextmanager
    def cached(
        self, also: Sequence[str] = (), num_partitions: int | None = None
    ) -> Iterator[Points]:
        """Cache only the key, features and ``also`` columns for repeated passes, in ``num_partitions`` partitions.

        The passes are CPU-bound, so by default an input with few partitions is repartitioned across all cores.
        """
        df = self.rows.select(self.key, NUMBERS, SLOTS, *also)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        if num_partitions or self._tasks < num_cores // 2:
            df = df.repartition(num_partitions or num_cores, self.key)
        with workspace.cached(df) as cached_df:
            yield replace(self, rows=cached_df)

    def dot(self, weights: np.ndarray) -> Column:
        """Return each point's dot product with ``weights``, computed in the JVM."""
        weight_array = constant_array([*weights.tolist(), 0.0], "double")
        terms = F.concat(
            F.transform(
                NUMBERS, lambda value, index: value * F.get(weight_array, index)
            ),
            F.transform(SLOTS, lambda slot: F.get(weight_array, slot)),
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def vector(self) -> Column:
        """Return each point as a Spark ML sparse vector. A JSON round trip is the only way to build one in the JVM."""
        active_indices = F.array_remove(SLOTS, self.width)
        fields = F.struct(
            F.lit(0).alias("type"),
            F.lit(self.width).alias("size"),
            F.concat(
                F.transform(NUMBERS, lambda _, index: index), active_indices
            ).alias("indices"),
            F.concat(NUMBERS, F.array_repeat(F.lit(1.0), F.size(active_indices))).alias(
                "values"
            ),
        )
        return F.from_json(F.to_json(F.array(fields)), ArrayType(VectorUDT()))[0]

    def apply(
        self,
        batch_fn: Callable[..., pa.Array],
        result_type: str,
        also: Sequence[str] = (),
    ) -> Column:
        """Apply ``batch_fn(batch, *also)`` as an Arrow UDF. Works on both batch and streaming DataFrames."""
        width = self.width

        @F.arrow_udf(result_type)
        def per_batch(
            numbers: pa.Array, slots: pa.Array, *extra_columns: pa.Array
        ) -> pa.Array:
            return batch_fn(
                PointBatch.of(numbers, slots, width),
                *(column.to_numpy() for column in extra_columns),
            )

        return per_batch(NUMBERS, SLOTS, *also)

    def total(
        self,
        batch_fn: Callable[..., np.ndarray],
        shape: Sequence[int],
        also: Sequence[str] = (),
    ) -> np.ndarray:
        """Sum ``batch_fn(batch, *also)``, an array of the given ``shape``, over all batches."""
        # Grow the chunk size with the width, so the per-row cost of accumulating the sums stays constant.
        width, also, chunk_size = (
            self.width,
            list(also),
            max(ROWS_PER_CHUNK, self.width),
        )

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(shape)
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    extra_columns = [chunk[name].to_numpy() for name in also]
                    sums += batch_fn(
                        PointBatch.of(chunk[NUMBERS], chunk[SLOTS], width),
                        *extra_columns,
                    )
            return sums

        df = self.rows.select(NUMBERS, SLOTS, *also)
        return tree_sum(df, sum_partition, math.prod(shape), self._tasks).reshape(shape)

    def luck(self, seed: int, salt: str) -> Column:
        """Return a uniform random value in [0, 1) per point, independent of row order and partitioning."""
        return KeyedRandom(seed, [self.key]).fraction(salt)

    def sample(self, fraction: float, seed: int, salt: str) -> Points:
        """Sample approximately ``fraction`` of the points, or all of them if it is at least 1."""
        return replace(self, rows=self.rows.filter(self.luck(seed, salt) < fraction))

    def take(
        self, limit: int, also: Sequence[str] = ()
    ) -> tuple[PointBatch, *tuple[np.ndarray, ...]]:
        """Collect at most ``limit`` points as a batch, followed by one array per column in ``also``."""
        table = (
            self.rows.select(NUMBERS, SLOTS, self.key, *also)
            .limit(limit)
            .toArrow()
            .sort_by(self.key)
        )
        batch = PointBatch.of(
            table[NUMBERS].combine_chunks(), table[SLOTS].combine_chunks(), self.width
        )
        return batch, *(table[name].to_numpy() for name in also)

    @cached_property
    def _tasks(self) -> int:
        return self.rows.select(self.key).rdd.getNumPartitions()
