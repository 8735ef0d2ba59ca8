"""Turn raw documents into packed training sequences: language filtering, two dedup passes, pseudonymization, packing.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns,
regardless of name, and recompute ``n_chars`` when the text changes. In every stage, texts are never truncated,
duplicate rows are kept or dropped together, nulls in other columns pass through, and an empty input produces an
empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tastemap.llm import (
    language_id,
    packing,
    pseudonyms,
    settings,
    simhash,
    substring_dedup,
)
from tastemap.llm.tables import read_table
from tastemap.llm.tokens import resolve_tokenizer_path
from tastemap.workspace import scratch_tables, working_files, create_temp_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents whose top language share is below 0.4.

    An even mix of three known languages is therefore dropped, while an even mix of two is kept. Texts without any
    letters, including null and empty texts, are always dropped. If no document is labelled, only that check applies.
    """
    model = language_id.LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _unnest_metadata(
        language_id.filter_by_language_score(_nest_metadata(docs), model), docs.columns
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each group of exact and near duplicates.

    Null and empty texts form a single group. Rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages from all but the first document containing them, and drop documents left empty.

    Texts that were already null or empty are kept. Rows with a null id are left unchanged.
    """
    deduped = substring_dedup.remove_duplicate_substrings(
        _nest_metadata(docs), settings.WINDOW_WORDS
    )
    return _unnest_with_updated_counts(
        deduped.filter((col("n_removed") == 0) | (col("text") != "")), docs.columns
    )


def pseudonymize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, key: str | None = None
) -> DataFrame:
    """Replace PII (personal numbers, addresses, dates) with keyed pseudonyms. Null and empty texts are unchanged."""
    return _unnest_with_updated_counts(
        pseudonyms.pseudonymize(
            _nest_metadata(docs), key or settings.get_pseudonym_key(docs)
        ),
        docs.columns,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments of fixed-length sequences, grouping similar documents.

    A null or empty text yields only the end-of-text token. Identical texts are ordered by id.
    """
    tokenizer_path = resolve_tokenizer_path(settings.PACKING_TOKENIZER)
    return packing.pack_along_curve(
        docs, tokenizer_path, settings.END_ID, settings.SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    The pseudonymization ``key`` defaults to the session's key, or else to one derived from that stage's input texts.
    Each stage's output is materialized to shared storage and deleted once the next stage's output has been written.
    """
    path = f"{create_temp_dir(spark, 'packed')}/table"

    def materialize_output(segments: DataFrame) -> DataFrame:
        segments.write.parquet(path)
        return spark.read.schema(segments.schema).parquet(path)

    stages = [
        partial(stage, key=key) if stage is pseudonymize else stage
        for _, stage in STAGES
    ]
    return _run_stages(spark, sf_dir, stages, materialize_output)


def _run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[Stage],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``stages`` to the documents in order and write the final result with ``materialize``."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize_input, working_files(spark):
        return materialize(
            stages[-1](
                spark,
                _run_stages(spark, sf_dir, stages[:-1], materialize_input),
                sf_dir,
            )
        )


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the other columns in a struct so operator outputs can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unnest_metadata(nested: DataFrame, columns: list[str]) -> DataFrame:
    return nested.select(
        *[
            col(name) if name == "text" else col("others")[name].alias(name)
            for name in columns
        ]
    )


def _unnest_with_updated_counts(nested: DataFrame, columns: list[str]) -> DataFrame:
    updated_metadata = col("others").withField("n_chars", length("text").cast("long"))
    return _unnest_metadata(nested.withColumn("others", updated_metadata), columns)
