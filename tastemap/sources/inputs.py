"""Input loaders for the end-to-end jobs. Each input can be raw text or a typed Parquet table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemap.names import CELL_KEYS
from tastemap.operators.features import AS_OF_YEAR, FeatureTables
from tastemap.operators.ordering import with_row_index
from tastemap.sources import files, formats, sinks, tables
from tastemap.sources.lines import read_lines
from tastemap.workspace import checkpoint


def load_rows(
    spark: SparkSession, path: str, file_format: formats.FileFormat
) -> DataFrame:
    """Load ``line_no`` and the format's columns for every record. Missing or unparseable values become null."""
    if tables.is_parquet(path):
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in file_format.schema.items()
        )
        return spark.read.schema(f"line_no bigint, {columns_ddl}").parquet(path)
    if sinks.is_ratings_output(spark, path):
        return with_row_index(
            sinks.read_ratings(spark, path), CELL_KEYS, "line_no"
        ).select("line_no", *file_format.schema)
    parsed = checkpoint(file_format.parse(read_lines(spark, path)))
    is_data_row = col("outcome").isin(formats.ACCEPTED, formats.REJECTED)
    return parsed.filter(is_data_row).select("line_no", *file_format.schema)


def load_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Load ``line_no``, ids and ``stars`` for every rating or labeled request."""
    return load_rows(spark, path, formats.RATINGS)


def load_requests(spark: SparkSession, path: str) -> DataFrame:
    """Load ``line_no`` and ids for every pair to score. Labels are not read, which prevents label leakage."""
    return load_rows(spark, path, formats.REQUESTS)


def load_features(
    spark: SparkSession,
    users_path: str,
    businesses_path: str,
    member_since_key: str,
    as_of_year: int,
) -> FeatureTables:
    """Build and checkpoint the model's feature tables from the latest profile per id."""
    users = load_rows(spark, users_path, _user_format(member_since_key))
    return FeatureTables.of(
        users, load_rows(spark, businesses_path, formats.ITEM_PROFILES), as_of_year
    ).checkpointed()


@dataclass(frozen=True)
class DataFolder:
    """Paths to the training ratings and the user and business profiles.

    ``member_since_key`` is the JSON key for the signup date in the user file.
    """

    ratings: str
    users: str
    businesses: str
    member_since_key: str = "member_since"

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        folder: DataFolder | str,
        ratings_file: str = "ratings.csv",
        member_since_key: str = "member_since",
    ) -> DataFolder:
        """Locate ``ratings_file``, ``user.json`` and ``business.json``, falling back to their Parquet tables."""
        if isinstance(folder, DataFolder):
            return folder

        def resolve_input_path(file_name: str, table: str) -> str:
            for path in (
                f"{folder.rstrip('/')}/{file_name}",
                tables.table_path(folder, table),
            ):
                if files.exists(spark, path):
                    return path
            raise FileNotFoundError(
                f"{folder} holds neither {file_name} nor {table}.parquet"
            )

        return cls(
            resolve_input_path(ratings_file, "ratings"),
            resolve_input_path("user.json", "user_profiles"),
            resolve_input_path("business.json", "business_profiles"),
            member_since_key,
        )

    @property
    def paths(self) -> list[str]:
        """The ratings, users and businesses paths."""
        return [self.ratings, self.users, self.businesses]

    @property
    def user_format(self) -> formats.JsonFormat:
        """The user profile format, configured with this folder's ``member_since_key``."""
        return _user_format(self.member_since_key)

    def load_users(self, spark: SparkSession) -> DataFrame:
        """Load every user profile with its ``line_no``, including duplicate ids."""
        return load_rows(spark, self.users, self.user_format)

    def load_businesses(self, spark: SparkSession) -> DataFrame:
        """Load every business profile with its ``line_no``, including duplicate ids."""
        return load_rows(spark, self.businesses, formats.ITEM_PROFILES)

    def load_features(
        self, spark: SparkSession, as_of_year: int = AS_OF_YEAR
    ) -> FeatureTables:
        """Build and checkpoint the model's feature tables from the latest profile per id."""
        return load_features(
            spark, self.users, self.businesses, self.member_since_key, as_of_year
        )


def _user_format(member_since_key: str) -> formats.JsonFormat:
    return replace(formats.USER_PROFILES, renamed={"member_since": member_since_key})
