"""Tests for sketch estimates against exact values."""

from collections import defaultdict

import pytest
from tastemap.plans import common_sql, matrix
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_raters_per_category(spark, data_dir):
    sql = f"""
        WITH {common_sql.LATEST_BUSINESSES_CTE}
        SELECT user_id, categories FROM ratings JOIN last_businesses USING (business_id)
        WHERE user_id IS NOT NULL AND categories IS NOT NULL
    """
    raters_by_category = defaultdict(list)
    for user, categories in to_sorted_tuples(run_sql(data_dir, sql)):
        for category in {
            entry.strip(" ").lower() for entry in categories.split(",")
        } - {""}:
            raters_by_category[category].append(user)

    estimates = to_sorted_tuples(matrix.approx_category_audience(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (category, len(users)) for category, users in raters_by_category.items()
    }
    for category, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(raters_by_category[category])), rel=0.05, abs=2
        )
