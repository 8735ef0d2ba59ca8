"""Business similarity plans based on the overlap between rater sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tastemap.jobs.similar import find_similar_items
from tastemap.names import CELL_KEYS, ITEM, NEIGHBOR
from tastemap.operators import jaccard, lsh, minhash, pairs, thresholds
from tastemap.operators.codes import encode_rating_ids
from tastemap.operators.histories import UserHistories
from tastemap.operators.lsh import LshIndex
from tastemap.operators.matrix import rated_cells
from tastemap.operators.nearest import nearest_items, nearest_pairs
from tastemap.plans import common_sql as sql
from tastemap.plans.storing import stored
from tastemap.sources import sinks
from tastemap.sources.tables import from_rows, read_table, table_path
from tastemap.sources.versions import Version, publish
from tastemap.workspace import checkpoint, new_temp_path

log = logging.getLogger(__name__)

_OVERLAP = f"{sql.CELLS_CTE}, {sql.overlap_cte()}"
_SIMILAR = "similar_pairs AS (SELECT * FROM overlap WHERE business_id_1 < business_id_2 AND similarity >= 0.5)"
_SIGNATURES = """signatures AS (
    SELECT business_id, j::INTEGER AS hash_no, min((a * x + b) % 2147483647) AS min_hash
    FROM (SELECT business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS x FROM cells), (
        SELECT j, 1 + (j * j * 1103515245 + 12345) % 2147483646 AS a,
            1 + (j * j * j * 214013 + 2531011) % 2147483646 AS b
        FROM range(1, 101) hashes(j)
    )
    GROUP BY business_id, j
)"""
_BANDS = f"""{_SIGNATURES},
widths(rows_per_band) AS (VALUES (2), (4), (5), (10)),
bands AS (
    SELECT business_id, rows_per_band, (hash_no - 1) // rows_per_band AS band,
        list(min_hash ORDER BY hash_no) AS bucket
    FROM signatures, widths GROUP BY ALL
),
candidates AS (
    SELECT rows_per_band, x.business_id AS business_id_1, y.business_id AS business_id_2, count(*) AS n_bands
    FROM bands x JOIN bands y USING (rows_per_band, band, bucket)
    WHERE x.business_id < y.business_id GROUP BY ALL
)"""


def similar_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find pairs with Jaccard similarity >= 0.5 using MinHash LSH and write them as sorted CSV."""
    output = output or new_temp_path(spark, "similar_items")
    return find_similar_items(
        spark, table_path(data_dir, "ratings"), output
    ).read_table()


def similar_items_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs with Jaccard similarity >= 0.5, for use when false negatives are unacceptable."""
    return jaccard.similar_pairs(_load_ratings(spark, data_dir))


SIMILAR_ITEMS_EXACT_SQL = f"""
WITH {_OVERLAP}, {_SIMILAR} SELECT business_id_1, business_id_2, n_common, similarity FROM similar_pairs
"""


def sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the :func:`similar_items_exact` pairs by first id, then second id, matching the CSV output."""
    return pairs.sort_pairs(
        checkpoint(similar_items_exact(spark, data_dir).drop("n_common"))
    )


SORT_PAIRS_SQL = f"SELECT * EXCLUDE (n_common) FROM ({SIMILAR_ITEMS_EXACT_SQL}) ORDER BY business_id_1, business_id_2"


def write_similar_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the :func:`similar_items_exact` pairs as sorted CSV and read them back."""

    def write(version: Version) -> None:
        sinks.write_similar_pairs(
            version.write_table(similar_items_exact(spark, data_dir)),
            f"{version.path}/csv",
        )

    output = output or new_temp_path(spark, "write_similar_pairs")
    published_version = publish(
        spark, output, [table_path(data_dir, "ratings")], "write_similar_pairs", write
    )
    return sinks.read_similar_pairs(spark, f"{published_version.path}/csv")


WRITE_SIMILAR_PAIRS_SQL = SORT_PAIRS_SQL


def filter_similar(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return pairs at or above a stricter threshold, which are likely duplicate business listings."""
    return jaccard.similar_pairs(_load_ratings(spark, data_dir), threshold)


FILTER_SIMILAR_SQL = (
    f"SELECT * FROM ({SIMILAR_ITEMS_EXACT_SQL}) WHERE similarity >= 0.8"
)


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of every business pair with at least one common rater."""
    return jaccard.compute_overlaps(_load_cells(spark, data_dir))


JACCARD_SIMILARITY_SQL = (
    f"WITH {_OVERLAP} SELECT * FROM overlap WHERE business_id_1 < business_id_2"
)


def co_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated both businesses in each similar pair, along with their ratings."""
    return jaccard.co_raters(
        similar_items_exact(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


CO_RATERS_SQL = f"""
WITH {_OVERLAP}, {_SIMILAR}, {sql.MATRIX_CTE},
starred AS (SELECT * FROM cells LEFT JOIN matrix USING (user_id, business_id))
SELECT business_id_1, business_id_2, x.user_id, x.stars AS stars_1, y.stars AS stars_2
FROM similar_pairs
JOIN starred x ON x.business_id = business_id_1
JOIN starred y ON y.business_id = business_id_2 AND y.user_id = x.user_id
"""


def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of each business by Jaccard similarity."""
    return nearest_items(UserHistories.of(_load_ratings(spark, data_dir)))


TOP_SIMILAR_ITEMS_SQL = f"""
WITH {_OVERLAP}
SELECT business_id_1 AS business_id,
    row_number() OVER (PARTITION BY business_id_1 ORDER BY similarity DESC, business_id_2) AS rank,
    business_id_2 AS neighbor_id, n_common, similarity
FROM overlap QUALIFY rank <= 10
"""


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`top_similar_items` as deduplicated undirected edges, flagging mutual neighbors."""
    return nearest_pairs(UserHistories.of(_load_ratings(spark, data_dir)))


CANONICAL_PAIRS_SQL = f"""
SELECT least(business_id, neighbor_id) AS business_id_1, greatest(business_id, neighbor_id) AS business_id_2,
    similarity, count(*) = 2 AS is_mutual
FROM ({TOP_SIMILAR_ITEMS_SQL}) GROUP BY ALL
"""


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and businesses retained at each similarity threshold from 10% to 100%."""
    return thresholds.threshold_sweep(_load_cells(spark, data_dir))


SIMILARITY_THRESHOLD_SWEEP_SQL = f"""
WITH {_OVERLAP}
SELECT pct::INTEGER AS threshold_pct, count(n_common) // 2 AS n_pairs, count(DISTINCT business_id_1) AS n_items
FROM range(10, 101, 10) thresholds(pct)
LEFT JOIN overlap ON 100 * n_common >= pct * (n_users_1 + n_users_2 - n_common)
GROUP BY pct
"""


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic 100-value MinHash signature of each business's rater set."""
    return minhash.signature_rows(
        minhash.indexed_signatures(_load_ratings(spark, data_dir))
    )


MINHASH_SIGNATURES_SQL = f"WITH {sql.CELLS_CTE}, {_SIGNATURES} SELECT * FROM signatures"


def lsh_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store a 50-band LSH index that buckets businesses with similar rater sets together."""

    def build_index(ratings: DataFrame) -> DataFrame:
        return lsh.bucket_index(minhash.indexed_signatures(ratings))

    return stored(spark, data_dir, output, "lsh_buckets", ["ratings"], build_index)


LSH_BUCKETS_SQL = f"""
WITH {sql.CELLS_CTE}, {_BANDS}
SELECT business_id, band, bucket[1] AS hash_1, bucket[2] AS hash_2,
    count(*) OVER (PARTITION BY band, bucket) AS bucket_size
FROM bands WHERE rows_per_band = 2
"""


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs that share an LSH bucket and need exact verification, and log their count."""
    index = LshIndex.indexed(_load_ratings(spark, data_dir))
    log.info("%d candidate pairs", index.n_candidates())
    return index.candidates()


LSH_CANDIDATES_SQL = f"""
WITH {sql.CELLS_CTE}, {_BANDS} SELECT business_id_1, business_id_2, n_bands FROM candidates WHERE rows_per_band = 2
"""


def candidate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the :func:`lsh_candidates` pairs as a measure of verification cost."""
    return from_rows(
        spark,
        [[LshIndex.indexed(_load_ratings(spark, data_dir)).n_candidates()]],
        "n_candidates bigint",
    )


CANDIDATE_COUNT_SQL = f"SELECT count(*) AS n_candidates FROM ({LSH_CANDIDATES_SQL})"


def lsh_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare LSH band widths by candidate count, recall and precision."""
    cells, *_ = encode_rating_ids(_load_ratings(spark, data_dir).select(*CELL_KEYS))
    return LshIndex.indexed(cells).band_tuning()


LSH_BAND_TUNING_SQL = f"""
WITH {_OVERLAP}, {_SIMILAR}, {_BANDS},
counts AS (
    SELECT rows_per_band, count(n_bands) AS n_candidates, (SELECT count(*) FROM similar_pairs) AS n_true,
        count(similarity) AS n_found
    FROM widths
    LEFT JOIN candidates USING (rows_per_band)
    LEFT JOIN similar_pairs USING (business_id_1, business_id_2)
    GROUP BY rows_per_band
)
SELECT *, n_found::DOUBLE / nullif(n_true, 0) AS pair_recall,
    n_found::DOUBLE / nullif(n_candidates, 0) AS pair_precision
FROM counts
"""


def approx_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate similar pairs from MinHash signatures alone, without comparing rater sets."""
    return LshIndex.hashed(_load_ratings(spark, data_dir)).search().estimated_pairs()


def approx_top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of each business among those that share an LSH bucket with it."""
    neighbors = LshIndex.hashed(_load_ratings(spark, data_dir)).nearest_items()
    return neighbors.select(ITEM, NEIGHBOR, "rank", "similarity")


def _load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_cells(_load_ratings(spark, data_dir))


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")
