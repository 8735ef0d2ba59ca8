"""Tests that every query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemap.plans.catalog import all_queries
from tests.support import assert_matches_sql, run_sql

QUERIES = {name: query for name, query in all_queries().items() if query.sql}

# One query for each operator whose execution strategy depends on group size.
SIZE_DEPENDENT_QUERIES = [
    "similarity_threshold_sweep",
    "refresh_similar_items",
    "similar_item_clusters",
    "lsh_candidates",
    "stream_predict_item_cf",
    "pearson_similarity",
    "top_similar_items",
    "item_neighbor_table",
    "refresh_pearson_weights",
    "top_neighbors",
    "overlap_fallback",
    "cf_parameter_sweep",
    "cf_cross_validation",
    "cf_weekly_backtest",
    "bias_baseline",
    "incidence_matrix",
]

# Reports that must return rows on empty input, and jobs that must succeed on a day with no data.
EMPTY_INPUT_QUERIES = [
    "matrix_shape",
    "validate_inputs",
    "rmse",
    "baseline_comparison",
    "cf_parameter_sweep",
    "lsh_band_tuning",
    "merge_delivery_and_score",
    "rating_graph_components",
    "stream_user_means",
]


@pytest.fixture(scope="class")
def data_dir(request):
    return request.getfixturevalue(request.cls.tables)


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield result futures for the class's selected queries. Small queries mostly wait, so run them concurrently."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query.run(spark, data_dir).toArrow(), QUERIES[name]
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


class TestOddTables:
    tables = "odd_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql(self, results, data_dir, name):
        assert results[name].result().num_rows > 0
        assert_matches_sql(results[name].result(), data_dir, QUERIES[name].sql)


def test_sort_pairs_matches_sql_row_order(spark, sample_dir):
    query = QUERIES["sort_pairs"]
    id_columns = ["business_id_1", "business_id_2"]
    expected = run_sql(sample_dir, query.sql).select(id_columns).to_pylist()
    assert (
        len(expected) > 20
        and query.run(spark, sample_dir).toArrow().select(id_columns).to_pylist()
        == expected
    )


@pytest.mark.usefixtures("tiny_limits")
class TestSmallGroupsCountingAsHot:
    tables = "odd_dir"

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_matches_sql(self, results, data_dir, name):
        assert_matches_sql(results[name].result(), data_dir, QUERIES[name].sql)


class TestEmptyTables:
    tables = "empty_dir"

    @pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
    def test_matches_sql(self, results, data_dir, name):
        assert_matches_sql(results[name].result(), data_dir, QUERIES[name].sql)


class TestGeneratedTables:
    tables = "sample_dir"

    @pytest.mark.parametrize(
        "name",
        ["predict_item_cf", "similar_items_exact", "item_user_sets", "rating_k_core"],
    )
    def test_matches_sql(self, results, data_dir, name):
        assert_matches_sql(results[name].result(), data_dir, QUERIES[name].sql)
