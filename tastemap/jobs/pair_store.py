"""Incrementally maintained store of similar business pairs, with the same results as a full rebuild."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, try_divide, when

from tastemap.concurrency import run_concurrently
from tastemap.functions.columns import null_to_zero, floor_power_of_two
from tastemap.names import CELL_KEYS, ITEM, ITEM_1, PAIR_KEYS, USER
from tastemap.operators import jaccard
from tastemap.operators.histories import UserHistories, to_user_histories
from tastemap.operators.joins import fits_broadcast, join_dimension, semi_join
from tastemap.operators.matrix import count_raters_per_item, rated_cells
from tastemap.operators.overlap import find_shared_raters
from tastemap.operators.pairs import explode_pair_items, join_both_sides
from tastemap.sources.keyed_table import FIRST_VERSION, KeyedTable
from tastemap.sources.versions import Version, VersionedFolder
from tastemap.workspace import checkpoint


class SimilarPairStore:
    """Stores the user-item matrix (``cells``), rater counts per business (``sizes``) and similar ``pairs``.

    An update only searches for pairs involving businesses that gained a rater. All three tables are committed
    atomically in the same version of ``root``, so an interrupted update never leaves them out of sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_initial_ratings: Callable[[], DataFrame],
        threshold: float = jaccard.THRESHOLD,
    ) -> None:
        self.spark, self.threshold = spark, threshold
        self.cells = KeyedTable(spark, root, CELL_KEYS, [USER], name="cells")
        self.sizes = KeyedTable(spark, root, [ITEM], name="sizes")
        self.pairs = KeyedTable(spark, root, PAIR_KEYS, [ITEM_1], name="pairs")
        self._versions = VersionedFolder(spark, root)

        def build(version: Version) -> None:
            self.cells.write(version, rated_cells(load_initial_ratings()))
            cells = self.cells.read(version)
            self.sizes.write(version, count_raters_per_item(cells))
            self.pairs.write(
                version,
                jaccard.similar_pairs(UserHistories.of(cells), threshold).drop(
                    "n_common"
                ),
            )

        self._versions.add_once(FIRST_VERSION, build)

    def add_ratings(self, batch_id: str, ratings: DataFrame) -> DataFrame:
        """Ingest a batch of ratings, idempotently per ``batch_id``, and return the changed pairs.

        Each pair has an ``old_similarity``, a ``new_similarity`` and a ``change_type`` of added, removed or changed.
        Replaying a batch older than the latest one is a no-op and returns no pairs.
        """

        def update(version: Version) -> None:
            batch_cells = rated_cells(ratings)
            new_cells = checkpoint(
                batch_cells.join(
                    self.cells.covering(batch_cells), list(CELL_KEYS), "left_anti"
                )
            )
            partial_sizes = count_raters_per_item(new_cells).unionByName(
                self.sizes.matching(new_cells)
            )
            new_sizes = checkpoint(
                partial_sizes.groupBy(ITEM).agg(F.sum("n_users").alias("n_users"))
            )
            query_items = new_sizes.filter(
                floor_power_of_two("n_users").isin(self._sizes_with_company(new_sizes))
            )
            changes = version.write_table(
                self._changed_pairs(new_cells, new_sizes, query_items)
            )

            is_removed = col("change_type") == "removed"
            upserts = changes.filter(~is_removed).select(
                *PAIR_KEYS, col("new_similarity").alias("similarity")
            )
            run_concurrently(
                self.spark,
                partial(
                    self.pairs.rewrite, version, upserts, changes.filter(is_removed)
                ),
                partial(self.sizes.rewrite, version, new_sizes),
                partial(self.cells.rewrite, version, new_cells),
            )

        return self._versions.table_if_current(
            self._versions.add_once(batch_id, update)
        )

    def _sizes_with_company(self, new_sizes: DataFrame) -> list[int]:
        """Return the size buckets that can yield a similar pair. This usually prunes the most-rated businesses."""
        sizes = (
            self.sizes.read().join(new_sizes, ITEM, "left_anti").unionByName(new_sizes)
        )
        n_by_size = dict(sizes.groupBy(floor_power_of_two("n_users")).count().collect())

        def count_compatible(size: int) -> int:
            return sum(
                n
                for other, n in n_by_size.items()
                if 2 * min(size, other) > self.threshold * max(size, other)
            )

        return [size for size in n_by_size if count_compatible(size) > 1]

    def _surroundings(self, new_cells: DataFrame, query_items: DataFrame) -> DataFrame:
        """Return ``query_items`` plus a superset of the size-compatible businesses that share a rater with them."""
        query_cells = join_dimension(
            self._cells_of(query_items, new_cells), query_items, [ITEM]
        )
        size_bounds = F.min("n_users").alias("least"), F.max("n_users").alias("most")
        raters = checkpoint(query_cells.groupBy(USER).agg(*size_bounds))
        co_rated = join_dimension(self.cells.matching(raters), raters, [USER]).groupBy(
            ITEM
        )
        co_rated = checkpoint(
            co_rated.agg(F.min("least").alias("least"), F.max("most").alias("most"))
        )
        size_ratio = least(col("n_users") / col("least"), col("most") / col("n_users"))
        compatible_items = co_rated.join(self.sizes.matching(co_rated), ITEM).filter(
            size_ratio >= self.threshold
        )
        return compatible_items.select(ITEM).union(query_items.select(ITEM))

    def _all_cells(self, new_cells: DataFrame) -> DataFrame:
        """Union the stored and new cells, flagging the stored ones with ``is_old``."""
        return (
            self.cells.read()
            .withColumn("is_old", lit(True))
            .unionByName(new_cells.withColumn("is_old", lit(False)))
        )

    def _cells_of(self, items: DataFrame, new_cells: DataFrame) -> DataFrame:
        return semi_join(self._all_cells(new_cells), items.select(ITEM))

    def _changed_pairs(
        self, new_cells: DataFrame, new_sizes: DataFrame, query_items: DataFrame
    ) -> DataFrame:
        """Find the pairs whose similarity changed.

        A batch small enough to broadcast filters the cells with scans. For a larger batch that would require
        shuffles, so the cells are dictionary-encoded once instead.
        """

        def find_candidate_pairs(histories: UserHistories) -> DataFrame:
            new_pairs = jaccard.similar_pairs(
                histories, self.threshold, focus=query_items
            ).select(*PAIR_KEYS)
            return new_pairs.union(
                jaccard.filter_pairs_by_items(self.pairs.read(), new_sizes).select(
                    *PAIR_KEYS
                )
            ).distinct()

        if fits_broadcast(new_cells):
            pruned_histories = to_user_histories(
                self._cells_of(self._surroundings(new_cells, query_items), new_cells)
            )
            return self._changes(
                checkpoint(find_candidate_pairs(pruned_histories)),
                self._all_cells(new_cells),
            )
        histories = UserHistories.of(self._all_cells(new_cells), lambda cells: cells)
        pairs = checkpoint(
            histories.items.encode(
                find_candidate_pairs(histories.keeping()), *PAIR_KEYS
            )
        )
        return histories.items.decode(
            self._changes(pairs, histories.with_coded_users()[0].cells), *PAIR_KEYS
        )

    def _changes(self, pairs: DataFrame, cells: DataFrame) -> DataFrame:
        cells = checkpoint(semi_join(cells, explode_pair_items(pairs)))
        overlaps = (
            find_shared_raters(pairs, cells)
            .groupBy(*PAIR_KEYS)
            .agg(
                count_if(col("is_old_1") & col("is_old_2")).alias("old"),
                count("*").alias("new"),
            )
        )
        sizes = cells.groupBy(ITEM).agg(
            count_if("is_old").alias("n_old"), count("*").alias("n_new")
        )
        old_sim, new_sim = (
            null_to_zero(
                try_divide(
                    state, col(f"n_{state}_1") + col(f"n_{state}_2") - col(state)
                )
            )
            for state in ("old", "new")
        )
        change_type = when(old_sim < self.threshold, "added").when(
            new_sim < self.threshold, "removed"
        )
        changed = join_both_sides(overlaps, sizes).filter(old_sim != new_sim)
        return changed.select(
            *PAIR_KEYS,
            old_sim.alias("old_similarity"),
            new_sim.alias("new_similarity"),
            change_type.otherwise("changed").alias("change_type"),
        )

    def _copy(self, version: Version) -> None:
        changes = version.read_table()
        cells = version.read_table("cells")
        is_removed = col("change_type") == "removed"
        upserts = changes.filter(~is_removed).select(
            *PAIR_KEYS, col("new_similarity").alias("similarity")
        )
        run_concurrently(
            self.spark,
            partial(
                self.pairs.upsert, version.label, upserts, changes.filter(is_removed)
            ),
            partial(
                self._pairs_by_second.upsert,
                version.label,
                upserts,
                changes.filter(is_removed),
            ),
            partial(
                self._sizes.upsert,
                version.label,
                version.read_table("sizes").drop("n_earlier"),
            ),
            partial(self._raters.upsert, version.label, cells),
            partial(self.cells.upsert, version.label, cells),
        )
