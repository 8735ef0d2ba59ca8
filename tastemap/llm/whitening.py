"""PCA whitening for embeddings: centre them, project them onto their principal components, and scale to unit variance.

The covariance is computed with the polarisation identity. Since Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b), the squared
centred values of each dimension and of each pairwise sum of dimensions yield all cross-covariances. In floating point
that subtraction would suffer catastrophic cancellation, so vectors are integers and all sums are exact, regardless of
row count, offset or partitioning. Each covariance is rounded once, before the eigendecomposition. Only the d(d + 1) / 2
sums leave the executors.

Exact moments can be added and subtracted across batches, so an incremental refit reads only added or removed vectors.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    desc,
    floor,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tastemap.llm.batches import to_list_array, lengths_to_offsets, to_struct_array
from tastemap.llm.frames import with_struct_fields
from tastemap.llm.vectors import is_finite_vector
from tastemap.sources import files

# Below this fraction of the first component's variance, a component is rounding noise and can't be scaled to variance 1.
MIN_RELATIVE_VARIANCE = 1e-11

_BLOCK_VALUES = 2**17
# Exact sums are split into digits of this many bits, so Spark can aggregate them over billions of tasks without overflow.
_DIGIT_BITS = 30
_MOST_DECIMAL_DIGITS = 38
_NO_LENGTH = -1


def quantized(name: str, scale: float = 2.0**16) -> Column:
    """Quantize a float vector column to ``floor(scale * x)``. The result is null unless all elements are finite."""
    return when(
        is_finite_vector(name),
        transform(name, lambda x: floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class Moments:
    """Exact moments of ``n`` integer vectors x, stored as arrays of Python integers.

    ``sums`` is S, the sum of the vectors, and ``products`` is the sum of the outer products of ``n * x - S`` with
    itself.
    """

    n: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, column: str = "embedding") -> Moments:
        """Compute the moments in two passes: one for the mean and one for the centred sums of squares."""
        vectors_df = vectors.select(_integer_vector_column(vectors, column))
        n, sums = _sum_modal_length_vectors(vectors_df)
        if not n:
            return cls(0, sums, np.zeros((0, 0), dtype=object))
        centre, remainder = sums // n, sums % n
        digits_df = vectors_df.mapInArrow(
            partial(_sum_squares, centre=centre), "cell long, place long, digit long"
        )
        digit_sums = digits_df.groupBy("cell", "place").agg(F.sum("digit")).toArrow()

        rows, columns = np.triu_indices(len(sums))
        centred_squares = np.zeros(len(rows), dtype=object)
        for cell, place, total in zip(*digit_sums.to_pydict().values()):
            centred_squares[cell] += total << _DIGIT_BITS * place
        # Tasks centre on the floored mean to keep their integers small. Correct the squares to the true mean.
        pair_remainders = np.where(
            rows == columns, remainder[rows], remainder[rows] + remainder[columns]
        )
        squares = n * n * centred_squares - n * pair_remainders**2

        diagonal = squares[rows == columns]
        products = np.zeros((len(sums), len(sums)), dtype=object)
        products[rows, columns] = products[columns, rows] = (
            squares - diagonal[rows] - diagonal[columns]
        ) // 2
        np.fill_diagonal(products, diagonal)
        return cls(n, sums, products)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Moments:
        """Load moments written by :meth:`save`."""
        saved = json.loads(files.read_text(spark, path))
        sums, products = (
            np.array(saved[name], dtype=object) for name in ("sums", "products")
        )
        return cls(saved["n"], sums, products.reshape(len(sums), len(sums)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the moments to a new JSON file without loss of precision."""
        files.write_text(spark, path, json.dumps(vars(self), default=np.ndarray.tolist))

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors. Vector lengths must match unless one set is empty."""
        return self._combined(other, 1)

    def __sub__(self, other: Moments) -> Moments:
        """Remove the contribution of the vectors in ``other``, which must be a subset of these vectors."""
        return self._combined(other, -1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (divisor n), with each entry rounded once."""
        return (self.products / max(self.n, 1) ** 3).astype(float)

    def _combined(self, other: Moments, sign: int) -> Moments:
        n = self.n + sign * other.n
        terms = [
            (factor, term) for factor, term in ((1, self), (sign, other)) if term.n
        ]
        if n < 0 or len({len(term.sums) for _, term in terms}) > 1:
            raise ValueError(
                "the vectors must have one length, and no more can be taken away than there are"
            )
        if not n:
            return Moments(0, np.zeros(0, dtype=object), np.zeros((0, 0), dtype=object))
        sums = sum(factor * term.sums for factor, term in terms)
        raw_products = sum(factor * term._around_origin() for factor, term in terms)
        return Moments(n, sums, n * n * raw_products - n * np.outer(sums, sums))

    def _around_origin(self) -> np.ndarray:
        return (self.products + self.n * np.outer(self.sums, self.sums)) // self.n**2


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``n`` vectors with element-wise totals ``sums``.

    ``components`` holds one unit eigenvector of the covariance matrix per row, in descending order of ``variances``.
    Each is signed so that its largest-magnitude entry is positive. ``total_variance`` is summed over all dimensions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_components: int | None = None,
        column: str = "embedding",
    ) -> Whitening:
        """Fit the top ``n_components`` (all by default) to a column of integer vectors.

        Vectors that are null, empty or contain a null are skipped, as are those that don't have the most common length
        (ties go to the longer length). Duplicate rows all count, and other columns are ignored. Zero-variance
        directions are dropped, so a single vector or an empty DataFrame yields no components. For components of equal
        variance, the orthonormal basis is arbitrary but independent of partitioning.
        """
        return cls.of(Moments.of(vectors, column), n_components)

    @classmethod
    def of(cls, moments: Moments, n_components: int | None = None) -> Whitening:
        """Fit from precomputed moments. Equivalent to calling :meth:`fit` on the underlying vectors."""
        covariance = moments.covariance
        variances, eigenvectors = np.linalg.eigh(covariance)
        selected = np.flatnonzero(
            variances > MIN_RELATIVE_VARIANCE * variances.max(initial=0)
        )[::-1][:n_components]
        components = eigenvectors.T[selected]
        for component in components:
            component *= np.sign(component[np.abs(component).argmax()])
        return cls(
            moments.n,
            moments.sums,
            components,
            variances[selected],
            float(covariance.trace()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a transform written by :meth:`save`."""
        saved = json.loads(files.read_text(spark, path))
        sums = np.array(saved["sums"], dtype=object)
        variances = np.array(saved["variances"])
        components = np.array(saved["components"]).reshape(len(variances), len(sums))
        return cls(saved["n"], sums, components, variances, saved["total_variance"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the transform to a new JSON file, so that new vectors can be projected into the same space."""
        files.write_text(spark, path, json.dumps(vars(self), default=np.ndarray.tolist))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``whitened`` (one value per component) and ``deviation`` columns to training or unseen ``vectors``.

        The deviation is n squared times the squared distance from the mean: an exact integer for ranking outliers, or
        null if it exceeds 38 digits. Both columns are null for vectors that the fit would have skipped. All rows and
        other columns are preserved, and empty input gives empty output.
        """

        def whiten(lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._whitened(block) for block in _blocks(lists, len(self.sums))]
            )

        schema = f"whitened array<double>, deviation decimal({_MOST_DECIMAL_DIGITS}, 0)"
        return with_struct_fields(
            vectors, arrow_udf(whiten, schema)(_integer_vector_column(vectors, column))
        )

    def _whitened(self, lists: pa.Array) -> pa.StructArray:
        n = max(self.n, 1)
        is_valid = _vector_lengths(lists) == len(self.sums)
        centred = _centre_vectors(
            lists.filter(is_valid), self.sums // n, largest_factor=n
        )
        remainder = self.sums % n
        projected = (
            (centred.astype(float) - (remainder / n).astype(float))
            @ self.components.T
            / np.sqrt(self.variances)
        )
        list_offsets = pa.array(
            lengths_to_offsets(is_valid * len(self.components)), pa.int32()
        )

        squared_norms = (centred * centred).sum(axis=1)
        cross_terms = centred @ remainder.astype(centred.dtype)
        distances = (
            n * n * squared_norms.astype(object)
            - 2 * n * cross_terms.astype(object)
            + remainder @ remainder
        )
        deviation = np.full(len(lists), None)
        deviation[is_valid] = [
            Decimal(value) if value < 10**_MOST_DECIMAL_DIGITS else None
            for value in distances
        ]
        return to_struct_array(
            whitened=pa.ListArray.from_arrays(
                list_offsets, projected.ravel(), mask=pa.array(~is_valid)
            ),
            deviation=pa.array(deviation, pa.decimal128(_MOST_DECIMAL_DIGITS, 0)),
        )


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the vectors' covariance matrix and the identity matrix.

    The covariance is computed in two passes from the given vectors, centred on their own mean. Returns 0 if there are
    no vectors or no components.
    """
    non_empty_df = whitened.select(column).filter(size(column) > 0)
    means = (
        non_empty_df.select(posexplode(column))
        .groupBy("pos")
        .agg(avg("col"), count("*"))
        .collect()
    )
    if not means:
        return 0.0
    mean = np.array([row[1] for row in sorted(means)])
    n = means[0][2]

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = batch[0].flatten().to_numpy().reshape(-1, len(mean)) - mean
            products += centred.T @ centred
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    cov_df = (
        non_empty_df.mapInArrow(sum_products, "cell long, product double")
        .groupBy("cell")
        .agg(F.sum("product") / n)
    )
    identity = (col("cell") % (len(mean) + 1) == 0).cast("double")
    return cov_df.agg(F.max(F.abs(cov_df[1] - identity))).first()[0]


def _integer_vector_column(df: DataFrame, column: str) -> Column:
    if df.schema[column].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{column} must hold integer vectors; see quantized()")
    return col(column)


def _vector_lengths(lists: pa.Array) -> np.ndarray:
    """Return each vector's length, or ``_NO_LENGTH`` if it is null, is empty or contains a null."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    elements = lists.flatten()
    is_valid = lengths > 0
    if elements.null_count:
        is_valid[
            np.repeat(np.arange(len(lists)), lengths)[
                elements.is_null().to_numpy(zero_copy_only=False)
            ]
        ] = False
    return np.where(is_valid, lengths, _NO_LENGTH)


def _to_matrix(lists: pa.Array, n_dimensions: int) -> np.ndarray:
    return (
        lists.flatten()
        .to_numpy()
        .astype(np.int64, copy=False)
        .reshape(len(lists), n_dimensions)
    )


def _sum_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the vector count and sum per batch and length. High and low 32 bits are summed separately to avoid overflow."""
    for batch in batches:
        lengths = _vector_lengths(batch[0])
        for length in np.setdiff1d(lengths, _NO_LENGTH):
            vectors = _to_matrix(batch[0].filter(lengths == length), length)
            high, low = (
                half.sum(axis=0).astype(object)
                for half in (vectors >> 32, vectors & 0xFFFFFFFF)
            )
            sums = pa.array((high << 32) + low, pa.decimal128(_MOST_DECIMAL_DIGITS, 0))
            yield pa.record_batch(
                {"n": [len(vectors)], "sums": to_list_array(sums, [length])}
            )


def _sum_modal_length_vectors(lists: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and exact sum of the vectors that have the most common length."""
    partial_sums = lists.mapInArrow(
        _sum_by_length, f"n long, sums array<decimal({_MOST_DECIMAL_DIGITS}, 0)>"
    )
    exploded = partial_sums.select(
        "n", size("sums").alias("length"), posexplode("sums")
    )
    totals = exploded.groupBy("length", "pos").agg(
        F.sum("n").alias("n"), F.sum("col").alias("total")
    )
    by_length = totals.groupBy("length", "n").agg(
        sort_array(collect_list(struct("pos", "total"))).alias("sums")
    )
    n, sums = by_length.orderBy(desc("n"), desc("length")).select(
        "n", "sums.total"
    ).first() or (0, [])
    return n, np.array([int(value) for value in sums], dtype=object)


def _blocks(lists: pa.Array, n_dimensions: int) -> Iterator[pa.Array]:
    block_size = _BLOCK_VALUES // max(n_dimensions, 1) + 1
    return (
        lists[start : start + block_size] for start in range(0, len(lists), block_size)
    )


def _centre_vectors(
    lists: pa.Array, centre: np.ndarray, largest_factor: int = 1
) -> np.ndarray:
    """Subtract ``centre`` from the vectors and return a matrix with one row per vector.

    The result is int64 if no sum of products of its entries, with each other or with numbers up to ``largest_factor``,
    can overflow. Otherwise it falls back to Python integers.
    """
    vectors = _to_matrix(lists, len(centre))
    if not vectors.size:
        return vectors
    max_abs = max(
        *(vectors.max(axis=0).astype(object) - centre),
        *(centre - vectors.min(axis=0).astype(object)),
    )
    dtype = (
        np.int64
        if 4 * max_abs * max(max_abs, largest_factor) * max(vectors.shape) < 2**63
        else object
    )
    return vectors.astype(dtype) - centre.astype(dtype)


def _sum_squares(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums of squares around ``centre``: each dimension, then its pairwise sums with later ones."""
    totals = np.zeros(len(centre) * (len(centre) + 1) // 2, dtype=object)
    for batch in batches:
        for block in _blocks(
            batch[0].filter(_vector_lengths(batch[0]) == len(centre)), len(centre)
        ):
            dimensions = np.ascontiguousarray(_centre_vectors(block, centre).T)
            squares = []
            for index, dimension in enumerate(dimensions):
                pair_sums = dimensions[index:] + dimension
                pair_sums[0] = dimension
                squares.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
            totals += np.concatenate(squares).astype(object)
    place = 0
    while totals.any():
        digits = (totals % 2**_DIGIT_BITS).astype(np.int64)
        yield pa.record_batch(
            {
                "cell": np.arange(len(totals)),
                "place": np.full(len(totals), place),
                "digit": digits,
            }
        )
        totals, place = totals >> _DIGIT_BITS, place + 1
