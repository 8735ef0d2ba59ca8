"""Dictionary-encode IDs for stages with high fan-out. IDs are long and incompressible; codes take only a few bytes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tastemap.functions.columns import has_ids
from tastemap.names import ITEM, USER
from tastemap.operators.joins import join_dimension
from tastemap.workspace import checkpoint

ID, CODE = "_id", "_code"


@dataclass(frozen=True)
class IdEncoding:
    """A lookup ``table`` that maps each ID to a unique integer code."""

    table: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> IdEncoding:
        """Assign consecutive codes from 0 in ID order, so that codes compare and break ties the same way as IDs."""
        ids = rows.select(col(column).alias(ID)).distinct().orderBy(ID)
        ids = checkpoint(
            ids.withColumns(
                {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
            )
        )
        offsets, n_ids = {}, 0
        for partition, min_serial, size in sorted(
            ids.groupBy("range").agg(F.min("serial"), count("*")).collect()
        ):
            offsets[partition], n_ids = n_ids - min_serial, n_ids + size
        offsets_sql = ", ".join(
            f"{offsets.get(partition, 0)}L"
            for partition in range(max(offsets, default=0) + 1)
        )
        code = expr(f"serial + array({offsets_sql})[range]").cast(
            "int" if n_ids < 2**31 else "long"
        )
        return cls(ids.select(ID, code.alias(CODE)))

    def ids(self, column: str) -> DataFrame:
        """Return all IDs in the lookup table, in a column named ``column``."""
        return self.table.select(col(ID).alias(column))

    def encode(self, rows: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Replace IDs in ``columns`` with codes. Unknown IDs drop the row, or become null with ``how="left"``."""
        return self._translate(rows, columns, ID, CODE, how)

    def encoder(self, column: str) -> Callable[[DataFrame], DataFrame]:
        """Return a cheaper version of :meth:`encode` for rows whose IDs are all in the lookup table.

        String IDs use a short hash as the join key to reduce shuffle size, unless there is a hash collision.
        """
        if dict(self.table.dtypes)[ID] == "string":
            hashed = IdEncoding(self.table.withColumn(ID, _short_hash(ID)))
            if not hashed.table.groupBy(ID).count().filter(col("count") > 1).count():
                return lambda rows: hashed.encode(
                    rows.withColumn(column, _short_hash(column)), column
                )
        return lambda rows: self.encode(rows, column)

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in ``columns`` with the original IDs."""
        return self._translate(rows, columns, CODE, ID, "inner")

    def decode_in_place(self, rows: DataFrame, column: str) -> DataFrame:
        """Like :meth:`decode`, for data without hot keys. Rows already partitioned by ``column`` are not reshuffled."""
        joined = rows.join(self.table.withColumnRenamed(CODE, column), column)
        return joined.withColumn(column, col(ID)).select(rows.columns)

    def _translate(
        self,
        rows: DataFrame,
        columns: tuple[str, ...],
        from_col: str,
        to_col: str,
        how: str,
    ) -> DataFrame:
        output_columns = rows.columns
        for column in columns:
            rows = join_dimension(
                rows, self.table.withColumnRenamed(from_col, column), [column], how
            )
            rows = rows.withColumn(column, col(to_col)).select(output_columns)
        return rows


def encode_rating_ids(ratings: DataFrame) -> tuple[DataFrame, IdEncoding, IdEncoding]:
    """Encode and checkpoint the ratings that have both IDs, and return them with the user and business encodings."""
    ratings = ratings.filter(has_ids())
    user_encoding = IdEncoding.of(ratings, USER)
    item_encoding = IdEncoding.of(ratings, ITEM)
    return (
        checkpoint(user_encoding.encode(item_encoding.encode(ratings, ITEM), USER)),
        user_encoding,
        item_encoding,
    )


def _short_hash(column: str) -> Column:
    return xxhash64(column)
