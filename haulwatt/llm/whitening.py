"""PCA whitening: project embeddings onto their leading principal components, scaled to unit variance.

Vectors are read from the ``embedding`` column. Null vectors and those with a null or non-finite element are dropped.
Shorter vectors are zero-padded to the longest length. Vectors are deduplicated before fitting so that duplicates
do not bias the model. Only the sums and covariance, whose size depends on the dimension alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.llm.frames import materialize_to_parquet
from haulwatt.llm.spectrum import leading_eigenpairs
from haulwatt.llm.tasks import prepare_tasks

_VECTOR_COLUMN = "embedding"


@dataclass(frozen=True)
class Moments:
    """The count, per-dimension sums and population covariance (divisor ``n``) of a set of vectors.

    The mean is ``origin + offset``. The terms are stored separately because the offset would be lost to rounding
    when the mean is far from zero. Integer sums are exact, or ``None`` on 64-bit overflow.
    """

    n: int
    sums: list[int | float | None]
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """The distinct training vectors (``fit_list``), their moments, and the top eigenvalues and components (as rows)."""

    fit_list: DataFrame
    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)


def _usable(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(
        F.forall(_VECTOR_COLUMN, lambda x: F.abs(x.cast("double")) < float("inf"))
    )


def _resize_vector(n_dims: int) -> Column:
    return F.slice(
        F.concat(
            _VECTOR_COLUMN, F.array_repeat(F.lit(0), n_dims - F.size(_VECTOR_COLUMN))
        ),
        1,
        n_dims,
    )


def _matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), n_dims)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Drop invalid vectors and quantize each element x to floor(scale * x), clamped to the range of a long."""
    return _usable(embeddings).withColumn(
        _VECTOR_COLUMN,
        F.transform(_VECTOR_COLUMN, lambda x: F.floor(scale * x.cast("double"))),
    )


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of a single column of equal-length vectors. Uses two passes to centre before multiplying."""
    prepare_tasks(vectors.sparkSession)
    entries = vectors.select(F.posexplode(vectors[0]).alias("dimension", "entry"))
    dimension_stats = sorted(
        entries.groupBy("dimension")
        .agg(F.count("*"), F.try_sum("entry"), F.avg("entry"))
        .collect()
    )
    if not dimension_stats:
        return Moments(vectors.count(), [], np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    _, (n, *_), sums, means = zip(*dimension_stats)
    origin = np.array(means)
    n_dims = len(means)
    schema = "row int, sums array<double>"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's scatter matrix, with the sum of its centred vectors as an extra last row."""
        partial_sums = np.zeros((n_dims + 1, n_dims))
        for batch in batches:
            centred = _matrix(batch[0], n_dims) - origin
            partial_sums[:-1] += centred.T @ centred
            partial_sums[-1] += centred.sum(axis=0)
        yield pa.record_batch(
            {
                "row": np.arange(n_dims + 1, dtype=np.int32),
                "sums": _to_list_array(partial_sums),
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_row: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, partial_sums in zip(
                batch["row"].to_pylist(), _matrix(batch["sums"], n_dims)
            ):
                sums_by_row[row] = sums_by_row.get(row, 0.0) + partial_sums
        if sums_by_row:
            yield pa.record_batch(
                {
                    "row": np.fromiter(sums_by_row, np.int32),
                    "sums": _to_list_array(np.stack([*sums_by_row.values()])),
                }
            )

    totals = (
        vectors.mapInArrow(compute_partial_sums, schema)
        .repartition("row")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    averages = _matrix(totals.sort_by("row")["sums"].combine_chunks(), n_dims) / n
    second_moments = averages[:-1]
    offset = averages[-1]
    return Moments(
        n,
        list(sums),
        origin,
        offset,
        (second_moments + second_moments.T) / 2 - np.outer(offset, offset),
    )


def fit_whitening(embeddings: DataFrame, n_components: int = 4) -> WhiteningModel:
    """Fit the top ``n_components`` principal components on the distinct valid vectors.

    Zero-variance directions cannot be scaled and are dropped, so fewer than two distinct vectors yield no
    components. Repeated eigenvalues get orthogonal components from their shared eigenspace.
    """
    valid_embeddings = _usable(embeddings)
    n_dims = valid_embeddings.agg(F.max(F.size(_VECTOR_COLUMN))).first()[0] or 0
    distinct_vectors = materialize_to_parquet(
        valid_embeddings.select(_resize_vector(n_dims).alias(_VECTOR_COLUMN)).distinct()
    )
    moments = compute_moments(distinct_vectors)
    return WhiteningModel(
        distinct_vectors, moments, *leading_eigenpairs(moments.covariance, n_components)
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return the valid rows, including duplicates, with a ``whitened`` column holding one value per component.

    Input dimensions beyond those the model was fitted on are ignored.
    """
    spark = embeddings.sparkSession
    n_dims = len(model.moments.origin)
    prepare_tasks(spark)
    whitening_matrix = model.components.T / np.sqrt(model.eigenvalues)
    params_broadcast = spark.sparkContext.broadcast(
        (model.moments.origin, model.moments.offset, whitening_matrix)
    )

    @F.arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        origin, offset, projection = params_broadcast.value
        return _to_list_array((_matrix(vectors, n_dims) - origin - offset) @ projection)

    return _usable(embeddings).withColumn(
        "whitened", project_vectors(_resize_vector(n_dims))
    )


def identity_error(model: WhiteningModel) -> float:
    """Recompute the whitened training vectors' covariance and return its maximum absolute error from the identity."""
    covariance = compute_moments(
        whiten(model.fit_list, model).select("whitened")
    ).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def deviation(moments: Moments) -> Column:
    """Return a vector's squared distance from the mean, times n^2. Exact for integers, or null on 64-bit overflow."""
    sums = F.array(*map(F.lit, moments.sums))

    def square_difference(element: Column, dimension_sum: Column) -> Column:
        difference = F.try_subtract(
            F.try_multiply(F.lit(moments.n).cast("long"), element), dimension_sum
        )
        return F.try_multiply(difference, difference)

    zero = F.lit(0).cast(
        "double" if any(isinstance(value, float) for value in moments.sums) else "long"
    )
    return F.aggregate(
        F.zip_with(_resize_vector(len(moments.sums)), sums, square_difference),
        zero,
        lambda acc, x: F.try_add(acc, x),
    )
