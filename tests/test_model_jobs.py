"""Tests for the jobs that train or use boosted trees, evaluated on held-out ratings."""

from functools import partial

import numpy as np
import pytest

from tastemap.concurrency import run_concurrently
from tastemap.operators.features import FEATURES
from tastemap.plans import deliveries, models
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def labels(small_dir):
    return dict(
        to_sorted_tuples(
            run_sql(
                small_dir,
                "SELECT line_no, stars FROM score_requests WHERE isfinite(stars)",
            )
        )
    )


def compute_rmse(predictions, labels, column="prediction"):
    predicted = dict(to_sorted_tuples(predictions.select("line_no", column)))
    return np.sqrt(
        np.mean(
            [(predicted[line_no] - stars) ** 2 for line_no, stars in labels.items()]
        )
    )


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def full_jobs(spark, small_dir, outputs):
    """Return the results of the jobs that train all 350 trees, run concurrently as they mostly idle on small data."""
    jobs = {
        "predict": models.predict_model,
        "hybrid": partial(models.predict_hybrid, output=f"{outputs}/hybrid"),
        "fit": partial(models.fit_rating_model, output=f"{outputs}/registry"),
        "explain": models.explain_predictions,
        "export": models.export_model_trees,
        "curves": models.feature_response_curves,
    }
    steps = [partial(job, spark, small_dir) for job in jobs.values()]
    return dict(zip(jobs, run_concurrently(spark, *steps, parallelism=len(jobs))))


@pytest.fixture(scope="module")
def full_predictions(full_jobs):
    return full_jobs["predict"]


def test_contributions_sum_to_full_model_predictions(full_jobs, full_predictions):
    sum_expr = " + ".join(
        ["base_value", *[f"{name}_contribution" for name in FEATURES]]
    )
    assert_rows_equal(
        full_jobs["explain"].selectExpr("line_no", "user_id", "business_id", sum_expr),
        full_predictions,
    )


def test_response_curves_correlate_with_profile_stars(full_jobs):
    curves = dict(list(full_jobs["curves"].toPandas().groupby("feature")))
    assert set(curves) == set(FEATURES)
    for points in curves.values():
        assert (
            abs(
                np.average(
                    points["response"] - points["mean_label"], weights=points["n_rows"]
                )
            )
            < 0.1
        )
    for name in ("user_average_stars", "item_stars"):
        assert curves[name]["feature_value"].corr(curves[name]["response"]) > 0.8


def test_batch_scoring_uses_upserted_profiles(spark, odd_dir):
    scored = models.score_rating_model(spark, odd_dir)
    sql = f"""
        SELECT line_no, if(isfinite(u.review_count), u.review_count, NULL) AS user_review_count,
            2025 - try_cast(regexp_extract(member_since, '^[0-9]{{4}}') AS INTEGER) AS user_tenure_years,
            if(isfinite(average_stars), average_stars, NULL) AS user_average_stars,
            if(isfinite(stars), stars, NULL) AS item_stars,
            if(isfinite(b.review_count), b.review_count, NULL) AS item_review_count, is_open AS item_is_open
        FROM ({deliveries.READ_PAIRS_SQL})
        LEFT JOIN ({deliveries.UPSERT_USER_PROFILES_SQL}) u USING (user_id)
        LEFT JOIN ({deliveries.UPSERT_ITEM_PROFILES_SQL}) b USING (business_id)
    """
    assert_matches_sql(scored.select("line_no", *FEATURES), odd_dir, sql)
    assert np.isfinite(scored.toPandas().prediction).all()


def test_batch_scoring_outperforms_mean_baseline(spark, small_dir):
    scored = models.score_rating_model(spark, small_dir)
    label_expr = "try_cast(split_part(raw_line, ',', 3) AS DOUBLE)"
    sql = f"SELECT line_no, {label_expr} FROM request_lines SEMI JOIN ({deliveries.READ_PAIRS_SQL}) USING (line_no)"
    request_labels = dict(
        to_sorted_tuples(run_sql(small_dir, f"{sql} WHERE isfinite({label_expr})"))
    )
    assert compute_rmse(scored, request_labels) < 0.95 * np.std(
        list(request_labels.values())
    )
