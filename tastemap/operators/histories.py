"""A compact rating matrix with integer-encoded business ids and one row of arrays per casual user."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from tastemap.concurrency import run_concurrently
from tastemap.functions.columns import has_ids
from tastemap.names import CELL_KEYS, ITEM, ITEM_1, USER
from tastemap.operators.codes import CODE, ID, IdEncoding
from tastemap.operators.joins import join_dimension, materialize_and_check_size
from tastemap.operators.matrix import count_raters_per_item, rated_cells
from tastemap.operators.overlap import RatersByActivity, split_by_activity
from tastemap.operators.portions import split_into_chunks
from tastemap.workspace import checkpoint


@dataclass(frozen=True)
class UserHistories:
    """Rating matrix cells whose business ids are encoded by ``items``.

    ``lists`` has one row per casual user, with the user's integer code and one array per cell column, sorted by
    business. ``busy`` keeps heavy users' cells as rows to bound array sizes, and is None if there are no heavy users.
    """

    items: IdEncoding
    lists: DataFrame
    busy: DataFrame | None

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        to_cells: Callable[[DataFrame], DataFrame] = rated_cells,
    ) -> UserHistories:
        """Build histories by applying ``to_cells`` to ``ratings``, which is scanned repeatedly and should be cheap to read.

        ``to_cells`` receives a user's rows in one partition, so grouping them by cell needs no further shuffle. Large
        inputs are encoded and aggregated into arrays one chunk of users at a time.
        """
        ratings = ratings.filter(has_ids())
        jobs = (
            lambda: IdEncoding.of(ratings, ITEM),
            lambda: split_by_activity(ratings),
            ratings.count,
        )
        item_encoding, raters, n_ratings = run_concurrently(ratings.sparkSession, *jobs)
        encode = item_encoding.encoder(ITEM)
        chunks = split_into_chunks(raters.casual, USER, n_ratings)
        lists = _listed(
            *[to_cells(encode(chunk).repartition(USER)) for chunk in chunks]
        )
        return cls(
            item_encoding,
            lists,
            raters.busy and checkpoint(to_cells(encode(raters.busy))),
        )

    @property
    def raters(self) -> RatersByActivity:
        """The cells as rows, split into casual and heavy users."""
        return RatersByActivity(
            self.lists.select(USER, inline(arrays_zip(*self._listed_columns))),
            self.busy,
        )

    @property
    def cells(self) -> DataFrame:
        """All cells as rows."""
        return (
            self.raters.casual
            if self.busy is None
            else self.raters.casual.unionByName(self.busy)
        )

    def keeping(self, *value_cols: str) -> UserHistories:
        """Select only the id columns and ``value_cols``."""
        heavy_cells = self.busy and self.busy.select(*CELL_KEYS, *value_cols)
        return UserHistories(
            self.items, self.lists.select(USER, CODE, ITEM, *value_cols), heavy_cells
        )

    def with_stars(self) -> UserHistories:
        """Keep only the cells with non-null ``stars``."""
        cols = self._listed_columns
        filtered = self.lists.withColumn(
            "rated", F.filter(arrays_zip(*cols), lambda cell: cell["stars"].isNotNull())
        )
        lists = filtered.filter(size("rated") > 0).select(
            USER, CODE, *[f"rated.{name}" for name in cols]
        )
        return UserHistories(
            self.items,
            checkpoint(lists),
            self.busy and self.busy.filter(col("stars").isNotNull()),
        )

    def with_coded_users(self) -> tuple[UserHistories, IdEncoding]:
        """Encode the user ids too, and return the histories with that encoding, which does not preserve id order."""
        casual_codes = self.lists.select(col(USER).alias(ID), CODE)
        encoded = replace(self, lists=self.lists.withColumn(USER, col(CODE)))
        if self.busy is None:
            return encoded, IdEncoding(casual_codes)
        heavy_codes = self.busy.select(col(USER).alias(ID)).distinct()
        heavy_codes = checkpoint(
            heavy_codes.withColumn(CODE, -1 - monotonically_increasing_id())
        )
        return replace(
            encoded, busy=checkpoint(IdEncoding(heavy_codes).encode(self.busy, USER))
        ), IdEncoding(casual_codes.union(heavy_codes))

    def with_audience_size(self) -> UserHistories:
        """Add ``n_users``, the business's rater count, to each cell."""
        rater_counts = checkpoint(count_raters_per_item(self.cells))
        heavy_cells = self.busy and checkpoint(
            join_dimension(self.busy, rater_counts, [ITEM])
        )
        return UserHistories(
            self.items,
            _listed(join_dimension(self.raters.casual, rater_counts, [ITEM])),
            heavy_cells,
        )

    def fans(self, focus: DataFrame | None = None) -> DataFrame:
        """Pair each casual user's cell with an :mod:`adjacency list <tastemap.operators.fans>` of all that user's cells.

        Rows for businesses whose code isn't in ``focus`` may be pruned. The filter is broadcast as a bitmap with
        64 codes per row, which stays within the broadcast limit for far more codes than a plain list would.
        """
        cols = self._listed_columns
        left_cols = inline(arrays_zip(*cols)).alias(*[f"{name}_1" for name in cols])
        adjacency_lists = self.lists.select(
            left_cols, *[col(name).alias(f"{name}_2") for name in cols]
        )
        if focus is None:
            return adjacency_lists
        bitmap, can_broadcast = materialize_and_check_size(
            focus.groupBy(_word_index(ITEM).alias("_word")).agg(
                bit_or(_bit_mask(ITEM)).alias("_bits")
            )
        )
        in_bitmap = (_word_index(ITEM_1) == col("_word")) & (
            _bit_mask(ITEM_1).bitwiseAND(col("_bits")) != 0
        )
        return (
            adjacency_lists.join(broadcast(bitmap), in_bitmap, "left_semi")
            if can_broadcast
            else adjacency_lists
        )

    def canonical_fans(self) -> DataFrame:
        """Like :meth:`fans`, but list only later businesses, so each unordered pair appears once per user."""
        cols = self._listed_columns
        position = col("place")
        indexed = self.lists.withColumn("place", explode(sequence(lit(1), size(ITEM))))
        return indexed.filter(position < size(ITEM)).select(
            *[element_at(name, position).alias(f"{name}_1") for name in cols],
            *[
                F.slice(name, position + 1, size(name)).alias(f"{name}_2")
                for name in cols
            ],
        )

    @property
    def _listed_columns(self) -> list[str]:
        return [name for name in self.lists.columns if name not in (USER, CODE)]


def to_user_histories(
    matrix: DataFrame | UserHistories, *value_cols: str
) -> UserHistories:
    """Return histories with the ids and ``value_cols`` of ``matrix``, which has one row per cell or is already compact."""
    if isinstance(matrix, UserHistories):
        return matrix.keeping(*value_cols)
    return UserHistories.of(
        checkpoint(matrix.select(*CELL_KEYS, *value_cols)), lambda cells: cells
    )


def _word_index(code_col: str) -> Column:
    return shiftright(code_col, 6)


def _bit_mask(code_col: str) -> Column:
    return expr(f"shiftleft(1L, int({code_col} & 63))")


def _listed(*chunks: DataFrame) -> DataFrame:
    """Aggregate cells into one row of arrays per user. The chunks must not share users and are computed sequentially."""
    cols = [ITEM, *chunks[0].drop(*CELL_KEYS).columns]
    results = []
    array_cols = [col("rated")[name].alias(name) for name in cols]
    for chunk_index, cells in enumerate(chunks):
        per_user = cells.groupBy(USER).agg(
            sort_array(collect_list(struct(*cols))).alias("rated")
        )
        user_code = monotonically_increasing_id() * len(chunks) + chunk_index
        results.append(
            checkpoint(per_user.select(USER, user_code.alias(CODE), *array_cols))
        )
    return reduce(DataFrame.union, results)
