"""Batch job that finds pairs of similar businesses in a ratings file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tastemap.functions.columns import has_ids
from tastemap.jobs.common import report, set_aside
from tastemap.operators import jaccard, lsh, minhash
from tastemap.sources.inputs import load_ratings
from tastemap.sources.sinks import write_similar_pairs
from tastemap.sources.versions import Version, publish

log = logging.getLogger(__name__)


def find_similar_items(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    threshold: float = jaccard.THRESHOLD,
    num_hashes: int = minhash.NUM_HASHES,
    rows_per_band: int = lsh.ROWS_PER_BAND,
    seed: int = minhash.SEED,
) -> Version:
    """Find businesses with similar rater sets using MinHash LSH, verifying candidates by exact Jaccard similarity.

    The version contains the pairs as ``table`` and as sorted ``csv``, ratings with a null id quarantined under
    ``set_aside``, and a report with the number of candidate pairs. Star values are ignored.
    """

    def write(version: Version) -> None:
        ratings = load_ratings(spark, ratings_path)
        search = lsh.LshIndex.hashed(ratings, num_hashes, rows_per_band, seed).search(
            threshold
        )
        metrics = report(
            version,
            {"n_candidates": search.n_candidates()},
            n_pairs=lambda: _write_pairs(version, search.verified_pairs()),
            set_aside=lambda: set_aside(version, ratings, when(~has_ids(), "null_id")),
        )
        log.info("similar businesses: %s", metrics)

    settings = ("similar_items", threshold, num_hashes, rows_per_band, seed)
    return publish(spark, output, [ratings_path], settings, write)


def _write_pairs(version: Version, pairs: DataFrame) -> int:
    stored_pairs, n_pairs = version.write_counted(pairs)
    write_similar_pairs(stored_pairs, f"{version.path}/csv")
    return n_pairs
