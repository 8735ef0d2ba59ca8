"""Test whitening against exact integer matrix products and NumPy's SVD."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tastemap.llm import whitening
from tastemap.llm.whitening import Moments, Whitening, identity_error, quantized
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_vectors,
    with_clashing_columns,
)


def make_correlated_vectors(
    n_vectors: int, n_dimensions: int, spread: int = 50, offset: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(n_vectors)
    correlated = rng.normal(size=(n_vectors, n_dimensions)) @ rng.normal(
        size=(n_dimensions, n_dimensions)
    )
    return (correlated * spread).astype(np.int64) + offset


def create_vectors_df(spark, vectors):
    return make_vectors(spark, list(enumerate(np.asarray(vectors).tolist())), "long")


def reference_whitening(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors (up to sign) and explained variance ratios, computed by SVD."""
    shifted = (vectors - vectors[0]).astype(float)
    left_vectors, singular_values, _ = np.linalg.svd(
        shifted - shifted.mean(axis=0), full_matrices=False
    )
    return (
        left_vectors * np.sqrt(len(vectors)),
        singular_values**2 / (singular_values**2).sum(),
    )


@pytest.mark.parametrize(
    ("spread", "offset"),
    [(50, 0), (3, -(2**62)), (2**58, 0)],
    ids=["plain", "far", "huge"],
)
def test_polarization_identity_gives_exact_products(spark, monkeypatch, spread, offset):
    monkeypatch.setattr(whitening, "_BLOCK_VALUES", 100)
    vectors = make_correlated_vectors(301, 7, spread, offset).astype(object)
    moments = Moments.of(create_vectors_df(spark, vectors))
    centered = 301 * vectors - vectors.sum(axis=0)
    assert (moments.n, moments.sums.tolist()) == (301, vectors.sum(axis=0).tolist())
    assert moments.products.tolist() == (centered.T @ centered).tolist()


@pytest.mark.parametrize(
    ("spread", "offset"), [(50, 10**17), (10**13, 0)], ids=["far", "huge"]
)
def test_whitened_vectors_match_reference_svd(spark, spread, offset):
    vectors = make_correlated_vectors(400, 12, spread, offset)
    model = Whitening.fit(create_vectors_df(spark, vectors), n_components=5)
    whitened_df = model.apply(create_vectors_df(spark, vectors))
    rows, (expected, variance_ratios) = sorted(
        whitened_df.collect()
    ), reference_whitening(vectors)
    actual = np.array([row.whitened for row in rows])
    assert actual == pytest.approx(
        expected[:, :5] * np.sign(actual[0] * expected[0, :5]), abs=1e-9
    )
    assert model.explained == pytest.approx(variance_ratios[:5])
    exact_vectors = vectors.astype(object)
    assert [row.deviation for row in rows] == (
        (400 * exact_vectors - exact_vectors.sum(axis=0)) ** 2
    ).sum(axis=1).tolist()
    assert identity_error(whitened_df) < 1e-12


def test_model_is_identical_across_partition_counts(spark):
    isotropic_df = create_vectors_df(
        spark, [[1, 0, 0], [-1, 0, 0], [0, 1, 0], [0, -1, 0], [0, 0, 1], [0, 0, -1]] * 5
    )
    coalesced_model = Whitening.fit(isotropic_df.coalesce(1))
    repartitioned_model = Whitening.fit(isotropic_df.repartition(7))
    assert np.array_equal(
        coalesced_model.components, repartitioned_model.components
    ) and coalesced_model.explained == pytest.approx([1 / 3] * 3)


def fields_to_dict(fitted) -> dict:
    return {
        name: (np.shape(value), np.asarray(value).tolist())
        for name, value in vars(fitted).items()
    }


def test_batch_moments_support_addition_and_subtraction(spark):
    old_batch = make_correlated_vectors(50, 4, offset=2**61)
    new_batch = make_correlated_vectors(7, 4, spread=2**40, offset=-(2**61))
    first, second, combined = (
        Moments.of(create_vectors_df(spark, batch))
        for batch in (old_batch, new_batch, np.concatenate([old_batch, new_batch]))
    )
    empty = combined - combined
    assert (
        fields_to_dict(first + second)
        == fields_to_dict(empty + combined - empty)
        == fields_to_dict(combined)
    )
    assert fields_to_dict(combined - second) == fields_to_dict(first) and not len(
        Whitening.of(empty).components
    )
    assert fields_to_dict(Whitening.of(combined - second, 2)) == fields_to_dict(
        Whitening.fit(create_vectors_df(spark, old_batch), 2)
    )
    with pytest.raises(ValueError, match="taken away"):
        second - first
    with pytest.raises(ValueError, match="one length"):
        first + Moments.of(create_vectors_df(spark, [[1]]))


@pytest.mark.parametrize("n", [0, 1, 30])
def test_saved_moments_and_transforms_round_trip_exactly(spark, tmp_path, n):
    vectors_df = create_vectors_df(spark, make_correlated_vectors(n, 3, offset=2**62))
    moments = Moments.of(vectors_df)
    for name, fitted in {
        "moments": moments,
        "transform": Whitening.of(moments, 2),
    }.items():
        fitted.save(spark, f"{tmp_path}/{name}.json")
        loaded = type(fitted).load(spark, f"{tmp_path}/{name}.json")
        assert fields_to_dict(loaded) == fields_to_dict(fitted)
    assert sorted(loaded.apply(vectors_df).collect()) == sorted(
        fitted.apply(vectors_df).collect()
    )


def test_identity_error_detects_drift(spark):
    vectors = make_correlated_vectors(200, 4)
    drifted_df = Whitening.fit(create_vectors_df(spark, vectors)).apply(
        create_vectors_df(spark, 2 * vectors + 1000)
    )
    assert identity_error(drifted_df) == pytest.approx(3)


def test_float_vectors_require_quantization(spark):
    float_df = make_vectors(
        spark, [(0, [0.3, -0.3]), (1, [float("nan"), 0.0]), (2, [None, 1.0]), (3, None)]
    )
    quantized_df = float_df.withColumn("embedding", quantized("embedding", 4))
    assert [row.embedding for row in sorted(quantized_df.collect())] == [
        [1, -2],
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="quantized"):
        Whitening.fit(float_df)
    with pytest.raises(TypeError, match="quantized"):
        Whitening.fit(quantized_df).apply(float_df)


@pytest.mark.parametrize(
    ("element", "n_bits"), [("byte", 8), ("int", 32), ("long", 64)]
)
def test_integer_boundary_values_do_not_overflow(spark, element, n_bits):
    min_value = -(2 ** (n_bits - 1))
    max_value = 2 ** (n_bits - 1) - 1
    rows = [
        [min_value, max_value],
        [min_value, min_value],
        [max_value, 3],
        [min_value, max_value],
    ]
    vectors_df = make_vectors(spark, list(enumerate(rows)), element).coalesce(1)
    moments = Moments.of(vectors_df)
    exact_vectors = np.array(rows, dtype=object)
    centered = len(rows) * exact_vectors - exact_vectors.sum(axis=0)
    assert moments.sums.tolist() == exact_vectors.sum(axis=0).tolist()
    assert moments.products.tolist() == (centered.T @ centered).tolist()
    whitened = np.array(
        [row.whitened for row in Whitening.of(moments).apply(vectors_df).collect()]
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(2))


def test_handles_edge_case_rows(spark):
    collinear_rows = [(1, [0, 0, 5]), (1, [0, 0, 5]), (2, [2, 4, 5]), (None, [2, 4, 5])]
    invalid_rows = [(3, None), (4, []), (5, [1, None, 1]), (6, [9, 9])]
    vectors_df = with_clashing_columns(
        make_vectors(spark, collinear_rows + invalid_rows, "int")
    ).withColumn("whitened", lit("old"))
    model = Whitening.fit(vectors_df)
    assert (model.n, model.explained.tolist()) == (4, pytest.approx([1]))
    rows = model.apply(vectors_df).collect()
    low = (pytest.approx([-1]), 80)
    high = (pytest.approx([1]), 80)
    expected = {1: low, 2: high, None: high} | dict.fromkeys([3, 4, 5, 6], (None, None))
    assert (
        len(rows) == 8
        and {row.vec_id: (row.whitened, row.deviation) for row in rows} == expected
    )
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], [(None, None)]), ([(1, [3, 4])], [([], 0)])],
)
def test_zero_variance_produces_no_components(spark, rows, expected):
    vectors_df = make_vectors(spark, rows, "long")
    whitened_df = Whitening.fit(vectors_df).apply(vectors_df)
    assert (
        whitened_df.select("whitened", "deviation").collect() == expected
        and identity_error(whitened_df) == 0
    )
