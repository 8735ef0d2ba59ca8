"""Exact document deduplication, using a minimal perfect hash index over the digests of historical documents.

The history's distinct SHA-256 digests are partitioned into shards of bounded size. Each shard has a minimal perfect
hash function and one slot per digest, holding the full digest and the id of the canonical document (``winner_id``).

1. A batch's distinct digests are hashed to their slots. A digest is in the index if its slot holds the same digest.
2. The remaining documents are grouped by digest, and the largest id in each group becomes canonical.
3. Every duplicate is verified byte by byte against its canonical text. Only these texts are fetched.
4. If verification fails, e.g. because the canonical document has since been edited or deleted, the texts with that
   digest are regrouped by content, so no result relies on a digest alone.

A heavily duplicated text is looked up only once. To avoid skew, its rows are salted (the ``lane`` column) and the
canonical text is replicated to each salt value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    decode,
    encode,
    explode,
    inline,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tastemap.llm.batches import to_list_array
from tastemap.llm.perfect_hash import NO_SLOT, PerfectHash
from tastemap.operators.joins import (
    join_dimension,
    broadcast_if_small,
    semi_join,
    shuffle_partitions,
)
from tastemap.sources.tables import from_rows
from tastemap.workspace import checkpoint, checkpoint_with_metrics, stored

# Average number of digests per shard, and maximum number a task looks up at a time. Neither affects the results.
SHARD_DIGESTS = 2**14
LOOKUP_DIGESTS = 2**17

_DIGEST_BYTES = 32
_SHARD = "shard long, level_words array<int>, bits binary, slots array<struct<digest: binary, winner_id: long>>"
_SETTINGS = "n_shards long, fold_case boolean"


@dataclass(frozen=True)
class DigestIndex:
    """An index of distinct historical texts, at 40 bytes each. With ``fold_case``, ASCII case is ignored."""

    shards: DataFrame
    n_shards: int
    fold_case: bool

    @classmethod
    def of(cls, history: DataFrame, fold_case: bool = False) -> DigestIndex:
        """Index the documents with a non-null id. Among identical texts, the largest id is canonical."""
        return cls._holding(_max_id_per_digest(history, fold_case), fold_case)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by :meth:`save`."""
        return cls(
            spark.read.schema(_SHARD).parquet(f"{path}/shards"),
            *spark.read.parquet(f"{path}/settings").first(),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write can't be loaded."""
        self.shards.write.parquet(f"{path}/shards")
        settings = from_rows(
            self.shards.sparkSession, [(self.n_shards, self.fold_case)], _SETTINGS
        )
        settings.write.parquet(f"{path}/settings")

    def extended_by(self, documents: DataFrame) -> DigestIndex:
        """Return an index with the new texts added, keeping existing canonical ids and not rescanning the history."""
        slots = self.shards.select(inline("slots"))
        new_entries = _max_id_per_digest(documents, self.fold_case).join(
            slots, "digest", "left_anti"
        )
        return self._holding(slots.unionByName(new_entries), self.fold_case)

    def find(self, rows: DataFrame) -> DataFrame:
        """Add ``winner_id`` to rows that are unique by ``digest``. It is null if the digest isn't in the index."""
        rows, n_rows = checkpoint_with_metrics(rows, count("*"))
        # If the batch is much larger than the history, spread it over several replicas of each shard.
        n_replicas = n_rows // (self.n_shards * LOOKUP_DIGESTS) + 1
        probes = rows.select(
            "*",
            _shard_of_digest(self.n_shards),
            pmod(F.hash("digest"), n_replicas).alias("copy"),
        )
        replicas = join_dimension(
            self.shards,
            broadcast_if_small(probes.select("shard", "copy").distinct()),
            ["shard"],
        )
        cogrouped = probes.groupBy("shard", "copy").cogroup(
            replicas.toDF(*replicas.columns).groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(
            _look_up_winners, StructType(list(rows.schema)).add("winner_id", "long")
        )

    @classmethod
    def _holding(cls, winners: DataFrame, fold_case: bool) -> DigestIndex:
        winners, n_digests = checkpoint_with_metrics(winners, count("*"))
        n_shards = max(math.ceil(n_digests / SHARD_DIGESTS), 1)
        shards = (
            winners.select("*", _shard_of_digest(n_shards))
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD)
        )
        return cls(stored(shards, "digest-index"), n_shards, fold_case)


def find_exact_duplicates(
    documents: DataFrame, history: DataFrame, index: DigestIndex
) -> DataFrame:
    """Map each row of ``documents`` to the canonical document with the same text, given ``history`` and its ``index``.

    Returns ``doc_id``, the text's ``digest``, ``keep_id``, ``group_size``, ``in_history`` and ``kept``. If a text is
    ``in_history``, the historical document is canonical; otherwise the largest id is. ``group_size`` is the number of
    rows in ``documents`` with that text.

    Null texts are treated as empty, and long texts are compared in full. Repeated rows are each counted and get the
    same result. A row with a null id is never matched: it is kept as a group of one, with a null ``keep_id``. Other
    columns are ignored. Either table may be empty, and they may overlap.
    """
    texts = _digest_texts(documents, index.fold_case)
    history_texts = _digest_texts(history, index.fold_case)
    salt = pmod(F.hash("doc_id"), shuffle_partitions(documents.sparkSession))
    rows = checkpoint(texts.select("doc_id", "digest", salt.alias("lane")))
    rows_with_id = rows.filter(col("doc_id").isNotNull())
    groups = index.find(
        rows_with_id.groupBy("digest").agg(
            *_group_aggregates(), collect_set("lane").alias("lanes")
        )
    )
    salted_groups = groups.select(
        "digest", explode("lanes").alias("lane"), *_dedup_result_columns()
    )
    results = checkpoint(rows_with_id.join(salted_groups, ["digest", "lane"]))

    collisions, n_collisions = checkpoint_with_metrics(
        _find_digest_collisions(results, texts, history_texts), count("*")
    )
    results = results.drop("lane")
    if n_collisions:
        regrouped = _grouped_by_bytes(
            semi_join(texts, collisions), semi_join(history_texts, collisions)
        )
        results = join_dimension(
            results, collisions, ["digest"], "left_anti"
        ).unionByName(regrouped)

    singleton_columns = {
        "keep_id": col("doc_id"),
        "group_size": lit(1),
        "in_history": lit(False),
    }
    results = results.unionByName(
        rows.filter(col("doc_id").isNull()).drop("lane").withColumns(singleton_columns)
    )
    return results.select(
        "doc_id",
        "digest",
        *singleton_columns,
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(
    documents: DataFrame, history: DataFrame, index: DigestIndex
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    duplicates = (
        find_exact_duplicates(documents, history, index)
        .filter(~col("kept"))
        .select(col("doc_id").alias("copy_id"))
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["copy_id"], "left_anti"
    )


def group_exact_duplicates(documents: DataFrame, fold_case: bool = False) -> DataFrame:
    """Run :func:`find_exact_duplicates` within a single table, keeping the largest id among identical texts.

    Since larger ids take precedence, the upper half of the id range serves as the history for looking up every row.
    """
    min_id, max_id = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    history = documents.filter(col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2)
    return find_exact_duplicates(documents, history, DigestIndex.of(history, fold_case))


def _digest_texts(documents: DataFrame, fold_case: bool) -> DataFrame:
    """Return ``doc_id``, the bytes to compare as ``content``, and their ``digest``."""
    text = coalesce("text", lit(""))
    content = _ascii_lower(text) if fold_case else text.cast("binary")
    texts = documents.select(col("doc_id").cast("long"), content.alias("content"))
    return texts.withColumn("digest", _digest(col("content")))


def _ascii_lower(text: Column) -> Column:
    """Return the text's bytes with only A-Z lowercased. Latin-1 decodes any byte, so invalid UTF-8 is preserved."""
    lowered_latin1 = translate(
        decode(text.cast("binary"), "ISO-8859-1"), ascii_uppercase, ascii_lowercase
    )
    is_ascii = (length(text) == octet_length(text)) & is_valid_utf8(text)
    return when(is_ascii, lower(text).cast("binary")).otherwise(
        encode(lowered_latin1, "ISO-8859-1")
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 8 * _DIGEST_BYTES))


def _max_id_per_digest(documents: DataFrame, fold_case: bool) -> DataFrame:
    texts_with_id = _digest_texts(documents, fold_case).filter(
        col("doc_id").isNotNull()
    )
    return texts_with_id.groupBy("digest").agg(F.max("doc_id").alias("winner_id"))


def _shard_of_digest(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), n_shards).alias("shard")


def _group_aggregates() -> list[Column]:
    return [F.max("doc_id").alias("last_id"), count("*").alias("group_size")]


def _dedup_result_columns() -> list[Column]:
    """Derive the per-row result columns from a group's :func:`_group_aggregates` and ``winner_id``."""
    keep_id = coalesce("winner_id", "last_id")
    in_history = col("winner_id").isNotNull()
    return [keep_id.alias("keep_id"), col("group_size"), in_history.alias("in_history")]


def _find_digest_collisions(
    results: DataFrame, texts: DataFrame, history_texts: DataFrame
) -> DataFrame:
    """Return the digests for which a duplicate's content doesn't match that of its canonical document."""
    join_keys = ["keep_id", "in_history", "lane"]
    candidate_pairs = (
        results.filter(col("doc_id") != col("keep_id"))
        .select("doc_id", *join_keys)
        .distinct()
    )
    duplicates = join_dimension(
        texts.drop("digest"), broadcast_if_small(candidate_pairs), ["doc_id"]
    )
    canonical_keys = broadcast_if_small(candidate_pairs.select(join_keys).distinct())

    def fetch_canonical(source: DataFrame, condition: Column) -> DataFrame:
        source_texts = source.select(
            col("doc_id").alias("keep_id"), col("content").alias("original")
        )
        return join_dimension(
            source_texts, canonical_keys.filter(condition), ["keep_id"]
        )

    canonical = fetch_canonical(history_texts, col("in_history")).unionByName(
        fetch_canonical(texts, ~col("in_history"))
    )
    joined = duplicates.join(
        canonical.dropDuplicates(join_keys).hint("merge"), join_keys, "left"
    )
    mismatches = joined.filter(~col("content").eqNullSafe(col("original")))
    return mismatches.select(_digest(col("content")).alias("digest")).distinct()


def _grouped_by_bytes(texts: DataFrame, history_texts: DataFrame) -> DataFrame:
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    winners = history_texts.groupBy("content").agg(F.max("doc_id").alias("winner_id"))
    groups = (
        texts_with_id.groupBy("content")
        .agg(*_group_aggregates())
        .join(winners, "content", "left")
    )
    return join_dimension(
        texts_with_id, groups.select("content", *_dedup_result_columns()), ["content"]
    ).drop("content")


def _build_shard(winners: pa.Table) -> pa.Table:
    slots = winners.select(["digest", "winner_id"]).to_struct_array().combine_chunks()
    digests = _digests_to_uint64(slots.field("digest"))
    perfect_hash = PerfectHash.of(digests)
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "level_words": pa.array([perfect_hash.level_words], pa.list_(pa.int32())),
            "bits": [perfect_hash.bits.tobytes()],
            "slots": to_list_array(
                slots.take(np.argsort(perfect_hash.slots(digests))), [len(slots)]
            ),
        }
    )


def _look_up_winners(rows: pa.Table, shard: pa.Table) -> pa.Table:
    winner_id = pa.nulls(len(rows), pa.int64())
    if len(shard):
        perfect_hash = PerfectHash(
            np.frombuffer(shard["bits"][0].as_py(), "<u8"),
            shard["level_words"][0].as_py(),
        )
        slots = shard["slots"][0].values
        digests = _digests_to_uint64(rows["digest"].combine_chunks())
        slot = perfect_hash.slots(digests)
        is_member = (slot != NO_SLOT) & (
            _digests_to_uint64(slots.field("digest"))[slot] == digests
        ).all(axis=1)
        winner_id = pa.array(slots.field("winner_id").to_numpy()[slot], mask=~is_member)
    return rows.drop_columns(["shard", "copy"]).append_column("winner_id", winner_id)


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    buffer = b"".join(digests.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, "<u8").reshape(-1, _DIGEST_BYTES // 8)
