"""Gradient-boosted regression trees, trained and scored on Spark.

Each tree samples its own rows and features. A single pass then builds the histogram that the tree needs at every
depth: the row count and residual sum in each cell of its features' bin grid. 350 trees of depth 18 therefore take
350 passes, whereas aggregating once per tree and level, as MLlib does, takes up to 6,300. Trees over the same features
are summed into one lookup table, so scoring is a sum of table lookups in generated code.

With many features or bins, that grid becomes too large. Such wide trees take one pass per level instead, advancing
each row one level from its cached node, and are scored by Spark expressions that traverse them. Both strategies
produce the same trees, and the amount of data that leaves the executors is bounded regardless of row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, rint, xxhash64

from tastemap.models.binning import Binning, LookupTables
from tastemap.models.residuals import RESIDUAL_STEP, Residuals, pack_blocks
from tastemap.models.settings import BoostingSettings
from tastemap.models.trees import Tree, grow_tree
from tastemap.models.walking import with_leaf_value_sums
from tastemap.names import DEFAULT_STARS
from tastemap.operators.features import FEATURES
from tastemap.workspace import checkpoint, working_files


@dataclass(frozen=True)
class TrainingSet:
    """Binned training rows, materialized once for reuse across models. ``n_missing`` counts missing values per feature."""

    rows: DataFrame | None
    binning: Binning
    n_rows: int
    mean_label: float
    n_missing: Mapping[str, int]
    blocks: DataFrame | None = None

    @classmethod
    def of(
        cls,
        labelled: DataFrame | Sequence[DataFrame],
        max_bins: int = BoostingSettings.max_bins,
        features: Sequence[str] = FEATURES,
        row_key: Sequence[str] = ("line_no",),
    ) -> TrainingSet:
        """Build a training set from rows that have the features and a finite ``label``.

        ``labelled`` is either one DataFrame or a sequence of chunks, which are materialized one at a time. Row sampling
        uses a hash of ``row_key``, so a retried task samples the same rows.
        """
        chunks = [labelled] if isinstance(labelled, DataFrame) else labelled
        columns = *features, "label", xxhash64(*row_key).alias("row_hash")
        df = reduce(
            DataFrame.union, [checkpoint(chunk.select(*columns)) for chunk in chunks]
        )
        binning = Binning.fit(df, features, max_bins)
        binned_df = binning.apply(df).drop(*features)
        mean_label = avg(rint(col("label") / RESIDUAL_STEP)) * RESIDUAL_STEP
        missing_counts = [count_if(col(column) == 0) for column in binning.columns]
        n_rows, mean_label, *n_missing = binned_df.agg(
            count("*"), mean_label, *missing_counts
        ).first()
        return cls(
            binned_df,
            binning,
            n_rows,
            mean_label if n_rows else DEFAULT_STARS,
            dict(zip(features, n_missing)),
        )

    @classmethod
    def for_fitting(
        cls, chunks: Sequence[DataFrame], max_bins: int = BoostingSettings.max_bins
    ) -> TrainingSet:
        """Build a :meth:`packed` training set without ``rows``, since fitting only reads the blocks."""
        with working_files(chunks[0].sparkSession) as in_outer_scope:
            return replace(in_outer_scope(cls.of(chunks, max_bins).packed), rows=None)

    def packed(self) -> TrainingSet:
        """Return this set with its training ``blocks`` precomputed, so that multiple models can share them."""
        if self.blocks is not None:
            return self
        return replace(
            self,
            blocks=pack_blocks(self.rows, self.binning, self.n_rows, self.mean_label),
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted gradient-boosted model. A row's prediction is ``base`` plus its leaf value in each tree."""

    settings: BoostingSettings
    binning: Binning
    base: float
    trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls, training: TrainingSet, settings: BoostingSettings = BoostingSettings()
    ) -> BoostedTrees:
        """Fit the trees with squared-error loss, starting from the mean label."""
        binning = training.binning
        rng = np.random.default_rng(settings.seed)
        trees = []
        features_per_tree = max(
            1, int(settings.feature_fraction * len(binning.features))
        )
        with closing(
            Residuals(training.packed().blocks, binning, training.n_rows)
        ) as residuals:
            for _ in range(settings.n_trees):
                feature_indices = np.sort(
                    rng.choice(len(binning.features), features_per_tree, replace=False)
                )
                features = tuple(binning.features[index] for index in feature_indices)
                with residuals.sample(
                    features, settings.row_fraction, salt=int(rng.integers(2**63))
                ) as sample:
                    trees.append(
                        grow_tree(features, binning.grid(features), sample, settings)
                    )
                residuals.subtract(trees[-1])
        return cls(settings, binning, training.mean_label, tuple(trees))

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def score(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add an unclamped prediction column to a batch or streaming DataFrame that has the model's features."""
        return self.with_predictions(
            self.binning.apply(rows), {name: self.n_trees}
        ).select(*rows.columns, name)

    def with_predictions(self, binned: DataFrame, cuts: Mapping[str, int]) -> DataFrame:
        """Add staged predictions to binned rows. ``cuts`` maps each output column to the number of trees to use."""
        wide_trees = [tree for tree in self.trees if not tree.has_table]
        wide_counts = {
            f"_walked_{n}": sum(not tree.has_table for tree in self.trees[:n])
            for n in cuts.values()
        }
        df = with_leaf_value_sums(binned, self.binning, wide_trees, wide_counts)
        df = self.binning.with_sums(
            df, {name: sum_lookup_tables(self.trees[:n]) for name, n in cuts.items()}
        )
        predictions = {
            name: self.base + col(name) + col(f"_walked_{n}")
            for name, n in cuts.items()
        }
        return df.withColumns(predictions).drop(*wide_counts)


def sum_lookup_tables(trees: Sequence[Tree]) -> LookupTables:
    """Sum the trees' lookup tables so that a row needs one lookup per feature set. Trees without a table are skipped."""
    tables = {}
    for tree in trees:
        if tree.has_table:
            tables[tree.features] = tables.get(tree.features, 0.0) + tree.table
    return tables
