"""Deduplicate businesses that have identical rater sets (audiences).

A thousand duplicates of a listing would collide in every bucket and require half a million comparisons. By
searching distinct audiences and expanding the matches afterwards, duplicates cost only the rows they add to
the output.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tastemap.functions.columns import has_ids, null_to_zero, floor_power_of_two
from tastemap.names import ITEM, ITEM_1, ITEM_2, PAIR_KEYS, USER
from tastemap.operators import joins
from tastemap.operators.joins import join_dimension, split_hot_keys, salted_join
from tastemap.operators.matrix import with_audience_size
from tastemap.operators.pairs import (
    add_side_suffix,
    canonical_pairs,
    swap_sides,
    join_both_sides,
)
from tastemap.workspace import checkpoint, checkpoint_with_metrics

FINGERPRINT = ("n_raters", "digest_a", "digest_b")

# Large audiences are split into blocks that average one to two times this many raters.
BLOCK_USERS = 512

# A business whose ratings exceed this many blocks is a hot key, and its raters are never shuffled to a single task.
_MOST_GATHERED_BLOCKS = 32

# Number of 64-bit words in an audience's parity bitmap.
_PARITY_WORDS = 4


def fingerprint(element: Column | str = USER) -> list[Column]:
    """Return aggregate expressions that identify a set of distinct elements by its size and a 128-bit hash."""
    digests = [
        bit_xor(xxhash64(lit(name), element)).alias(name) for name in FINGERPRINT[1:]
    ]
    return [count("*").alias(FINGERPRINT[0]), *digests]


def overlap_upper_bound() -> Column:
    """Return an upper bound on the raters shared by two audiences, using the ``n_users`` and ``parity`` of each.

    Each rater flips one bit of the parity bitmap. Shared raters cancel out, so each bit that differs between two
    bitmaps implies a rater on only one side (Sandes, Teodoro and Melo, *Bitmap filter*, Information Systems 2020).
    """
    words = [f"word_{i}" for i in range(_PARITY_WORDS)]
    n_differing = sum(
        bit_count(col("parity_1")[word].bitwiseXOR(col("parity_2")[word]))
        for word in words
    )
    return least(
        "n_users_1",
        "n_users_2",
        shiftright(col("n_users_1") + col("n_users_2") - n_differing, 1),
    )


@dataclass(frozen=True)
class RaterSets:
    """The distinct rater sets (audiences) of a rating matrix, each keyed by its smallest member business ID.

    ``members`` has ``member_id``, the ``business_id`` of its audience, ``n_users``, ``n_members`` and ``parity``.
    ``blocks`` stores each audience's ``users`` as arrays, with large audiences hash-partitioned into several blocks.
    ``most_members`` is the size of the largest duplicate group, and ``n_copy_pairs`` is the total duplicate pair count.
    """

    members: DataFrame
    blocks: DataFrame
    most_members: int
    n_copy_pairs: int

    @classmethod
    def of(cls, cells: DataFrame) -> RaterSets:
        """Group businesses by rater set. ``cells`` is scanned twice and may contain duplicates and missing IDs."""
        cells = cells.filter(has_ids()).select(ITEM, USER)
        non_hot, hot = split_hot_keys(cells, ITEM, _MOST_GATHERED_BLOCKS * BLOCK_USERS)
        n_users = count("*").over(Window.partitionBy(ITEM))
        blocks = _group_into_blocks(
            non_hot.repartition(ITEM).distinct().withColumn("n_users", n_users)
        )
        if hot is not None:
            blocks = blocks.union(
                _group_into_blocks(with_audience_size(hot.distinct()))
            )
        blocks = checkpoint(blocks)
        raters = blocks.select(
            col(ITEM).alias("member_id"), explode("users").alias(USER)
        )
        items = raters.groupBy("member_id").agg(*fingerprint(), _parity_bitmap())
        groups = items.groupBy(*FINGERPRINT).agg(
            F.min("member_id").alias(ITEM), count("*").alias("n_members")
        )
        members = join_dimension(items, groups, FINGERPRINT).withColumnRenamed(
            "n_raters", "n_users"
        )
        members = members.select("member_id", ITEM, "n_users", "n_members", "parity")
        n_dup_pairs = shiftright(F.sum(col("n_members") - 1), 1)
        members, *metrics = checkpoint_with_metrics(
            members, null_to_zero(F.max("n_members")), null_to_zero(n_dup_pairs)
        )
        duplicates = members.filter(col("member_id") != col(ITEM)).select(
            col("member_id").alias(ITEM)
        )
        return cls(
            members,
            checkpoint(join_dimension(blocks, duplicates, [ITEM], "left_anti")),
            *metrics,
        )

    @property
    def groups(self) -> DataFrame:
        """One row per audience: ``business_id``, ``n_users``, ``n_members`` and ``parity``."""
        return self.members.filter(col("member_id") == col(ITEM)).drop("member_id")

    @property
    def cells(self) -> DataFrame:
        """The matrix cells of each audience's representative business, with the audience's ``n_users``."""
        return self.blocks.select(ITEM, "n_users", explode("users").alias(USER))

    def count_common(self, sized_pairs: DataFrame) -> DataFrame:
        """Return distinct audience pairs with their sizes and ``n_common``, computed by block-wise intersection.

        Block counts are powers of two, so each block of the larger audience overlaps only one block of the smaller.
        The smaller side is joined first because its rater arrays are carried through the second join.
        """
        n_blocks = greatest(_n_blocks("n_users_1"), _n_blocks("n_users_2"))
        rows = swap_sides(
            sized_pairs.withColumn("swapped", col("n_users_1") > col("n_users_2")),
            col("swapped"),
        )
        rows = rows.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        for side, key in enumerate(PAIR_KEYS, start=1):
            rows = rows.withColumn(
                f"block_{side}", col("block") % _n_blocks(f"n_users_{side}")
            )
            rows = join_dimension(
                rows,
                add_side_suffix(self.blocks.drop("n_users"), side),
                [key, f"block_{side}"],
            )
        n_common = F.sum(size(array_intersect("users_1", "users_2"))).alias("n_common")
        overlap_counts = rows.groupBy(
            *PAIR_KEYS, "n_users_1", "n_users_2", "swapped"
        ).agg(n_common)
        return swap_sides(overlap_counts, col("swapped")).drop("swapped")

    def containing(self, items: DataFrame) -> DataFrame:
        """Return the audience IDs of the businesses in ``items``."""
        member_ids = items.select(col(ITEM).alias("member_id")).distinct()
        return self.members.join(member_ids, "member_id", "left_semi").select(ITEM)

    def self_pairs(self, metrics: Mapping[str, Column]) -> DataFrame:
        """Pair each multi-member audience with itself. Expressions in ``metrics`` may reference ``n_users``."""
        return self.groups.filter(col("n_members") > 1).select(
            col(ITEM).alias(ITEM_1),
            col(ITEM).alias(ITEM_2),
            *[value.alias(name) for name, value in metrics.items()],
        )

    def expand(
        self, pairs: DataFrame, duplicate_metrics: Mapping[str, Column]
    ) -> DataFrame:
        """Expand audience pairs into canonical business pairs, and add the pairs within each duplicate group.

        ``duplicate_metrics`` maps each metric column to keep to its value for a pair of duplicates.
        """
        pairs = pairs.select(*PAIR_KEYS, *duplicate_metrics).unionByName(
            self.self_pairs(duplicate_metrics)
        )
        members = self.members.select(ITEM, "member_id")
        for side, key in enumerate(PAIR_KEYS, start=1):
            if self.most_members <= joins.TILE_ROWS:
                pairs = join_dimension(pairs, add_side_suffix(members, side), [key])
            else:
                pairs = salted_join(
                    checkpoint(pairs), add_side_suffix(members, side), [key]
                )
        dedup_condition = (col(ITEM_1) != col(ITEM_2)) | (
            col("member_id_1") < col("member_id_2")
        )
        expanded = pairs.filter(dedup_condition).select(
            col("member_id_1").alias(ITEM_1),
            col("member_id_2").alias(ITEM_2),
            *duplicate_metrics,
        )
        return canonical_pairs(expanded)

    def with_pair_counts(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_pairs``, the number of business pairs that each audience pair represents."""
        with_member_counts = join_both_sides(
            pairs, self.groups.select(ITEM, "n_members")
        )
        n_1 = col("n_members_1")
        n_2 = col("n_members_2")
        is_self_pair = col(ITEM_1) == col(ITEM_2)
        n_pairs = when(is_self_pair, shiftright(n_1 * (n_1 - 1), 1)).otherwise(
            n_1 * n_2
        )
        return with_member_counts.select(*pairs.columns, n_pairs.alias("n_pairs"))


def _group_into_blocks(sized_cells: DataFrame) -> DataFrame:
    block = pmod(xxhash64(USER), _n_blocks("n_users")).alias("block")
    return sized_cells.groupBy(ITEM, "n_users", block).agg(
        collect_list(USER).alias("users")
    )


def _parity_bitmap() -> Column:
    bit_index = pmod(F.hash(USER), 64 * _PARITY_WORDS)
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    masks = [
        when(shiftright(bit_index, 6) == i, bit).otherwise(0)
        for i in range(_PARITY_WORDS)
    ]
    return struct(
        *[bit_xor(mask).alias(f"word_{i}") for i, mask in enumerate(masks)]
    ).alias("parity")


def _n_blocks(n_users: str) -> Column:
    return floor_power_of_two(ceil(col(n_users) / BLOCK_USERS))
