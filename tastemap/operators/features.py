"""The six user and business profile features that the model uses to predict a rating."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, try_divide

from tastemap.functions.columns import finite_or_null, null_to_zero
from tastemap.names import CELL_KEYS, ITEM, USER
from tastemap.operators.codes import IdEncoding
from tastemap.operators.joins import join_dimension
from tastemap.operators.matrix import (
    star_totals,
    filter_valid_events,
    filter_valid_ratings,
)
from tastemap.operators.ordering import latest_per_key, with_exclusive_prefix_sums
from tastemap.workspace import checkpoint, checkpoint_all

FEATURES = (
    "user_review_count",
    "user_tenure_years",
    "user_average_stars",
    "item_stars",
    "item_review_count",
    "item_is_open",
)

# Default reference year for tenure. It is fixed so that results don't depend on the current date.
AS_OF_YEAR = 2025


def get_latest_profiles(profiles: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest profile of each non-null id. Nulls aren't filled from earlier profiles."""
    valid_profiles = profiles.filter(col(key).isNotNull()).select(
        key, "line_no", *columns
    )
    return latest_per_key(valid_profiles, [key]).drop("line_no")


def user_features(profiles: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Return each user's review count, tenure in years and average stars. Invalid values become null."""
    signup_year = regexp_extract("member_since", r"\A([0-9]{4})", 1).try_cast("int")
    features = profiles.withColumns(
        {
            "user_review_count": finite_or_null("review_count"),
            "user_tenure_years": lit(as_of_year) - signup_year,
            "user_average_stars": finite_or_null("average_stars"),
        }
    )
    return get_latest_profiles(features, USER, *FEATURES[:3])


def item_features(profiles: DataFrame) -> DataFrame:
    """Return each business's stars, review count and open flag. Invalid values become null."""
    features = profiles.withColumns(
        {
            "item_stars": finite_or_null("stars"),
            "item_review_count": finite_or_null("review_count"),
            "item_is_open": col("is_open"),
        }
    )
    return get_latest_profiles(features, ITEM, *FEATURES[3:])


@dataclass(frozen=True)
class FeatureTables:
    """User and business feature tables, joined the same way for training and scoring."""

    users: DataFrame
    items: DataFrame
    as_of_year: int

    @classmethod
    def of(
        cls,
        user_profiles: DataFrame,
        business_profiles: DataFrame,
        as_of_year: int = AS_OF_YEAR,
    ) -> FeatureTables:
        """Build the feature tables from raw profiles that have a ``line_no`` column."""
        return cls(
            user_features(user_profiles, as_of_year),
            item_features(business_profiles),
            as_of_year,
        )

    def checkpointed(self) -> FeatureTables:
        """Checkpoint both tables, for callers that join them repeatedly."""
        return FeatureTables(*checkpoint_all(self.users, self.items), self.as_of_year)

    def encoded(
        self, user_encoding: IdEncoding, item_encoding: IdEncoding
    ) -> FeatureTables:
        """Replace ids with their integer codes, dropping ids that have none."""
        return FeatureTables(
            user_encoding.encode(self.users, USER),
            item_encoding.encode(self.items, ITEM),
            self.as_of_year,
        )

    def updated_by(self, updates: FeatureTables) -> FeatureTables:
        """Upsert ``updates`` by id. A matching id has all of its features replaced."""
        return FeatureTables(
            self.users.join(updates.users, USER, "left_anti").unionByName(
                updates.users
            ),
            self.items.join(updates.items, ITEM, "left_anti").unionByName(
                updates.items
            ),
            self.as_of_year,
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the six features onto ``rows``. An id without a profile gets nulls for its three features."""
        joined = join_dimension(
            join_dimension(rows, self.users, [USER], "left"), self.items, [ITEM], "left"
        )
        return joined.select(*rows.columns, *FEATURES)

    def with_label(self, rows: DataFrame) -> DataFrame:
        """Return each row's ``line_no``, ids and features, with its stars as ``label``."""
        return self.attach(rows).select(
            "line_no", *CELL_KEYS, *FEATURES, col("stars").alias("label")
        )

    def training_rows(self, ratings: DataFrame) -> DataFrame:
        """Apply :meth:`with_label` to every valid rating, without deduplicating."""
        return self.with_label(filter_valid_ratings(ratings))


def n_missing_features() -> Column:
    """Count how many of a row's six features are null."""
    return sum(col(name).isNull().cast("int") for name in FEATURES)


def assemble_feature_vectors(rows: DataFrame, fill_value: float = -1.0) -> DataFrame:
    """Assemble the six features into a ``features`` vector, filling nulls because MLlib estimators reject them."""
    filled = rows.withColumns(
        {name: coalesce(name, lit(fill_value)) for name in FEATURES}
    )
    return (
        VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        .transform(filled)
        .drop(*FEATURES)
    )


def point_in_time_features(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """For each valid event, compute the count and mean of its user's and its business's strictly earlier ratings.

    All stored ratings are treated as earlier than the feed. Events with the same timestamp exclude each other.
    """
    events = checkpoint(
        filter_valid_events(feed).select("event_id", *CELL_KEYS, "stars", "rated_at")
    )
    rows, feature_cols = events, []
    for entity, key in (("user", USER), ("item", ITEM)):
        sum_cols = {"n_earlier": col("n_rows"), "total_earlier": col("total_stars")}
        cumsums = with_exclusive_prefix_sums(
            star_totals(events, key, "rated_at"), ["rated_at"], sum_cols, groups=[key]
        )
        prior = join_dimension(
            cumsums.select(key, "rated_at", *sum_cols),
            star_totals(ratings, key),
            [key],
            "left",
        )
        n = col("n_earlier") + null_to_zero("n_rows")
        mean = try_divide(col("total_earlier") + null_to_zero("total_stars"), n)
        prior = prior.select(
            key,
            "rated_at",
            n.alias(f"{entity}_n_before"),
            mean.alias(f"{entity}_mean_before"),
        )
        rows = join_dimension(rows, prior, [key, "rated_at"])
        feature_cols += prior.columns[2:]
    return rows.select(
        "event_id", *CELL_KEYS, *feature_cols, col("stars").alias("label")
    )
