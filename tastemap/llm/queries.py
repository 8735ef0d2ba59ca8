"""Queries that run each operator on a full table in a corpus directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    split,
)

from tastemap.llm import (
    block_search,
    exact_dedup,
    language_id,
    packing,
    page_differencing,
    piece_lattice,
    pivot_index,
    pseudonyms,
    settings,
    sharding,
    simhash,
    substring_dedup,
)
from tastemap.llm.piece_table import PieceTable
from tastemap.llm.tables import read_table
from tastemap.llm.tokens import resolve_tokenizer_path


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, clustered by language, source and length."""
    documents = read_table(spark, data_dir, "documents")
    sharded = sharding.shard_along_curve(
        documents, ["lang", "source", "n_chars"], n_shards=40, size=col("n_chars")
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_key",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII (identifying numbers, addresses and dates) replaced by pseudonyms."""
    documents = read_table(spark, data_dir, "documents")
    key = settings.get_pseudonym_key(documents)
    return pseudonyms.pseudonymize(documents, key).select(
        "doc_id", "text", "n_pseudonyms"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every twentieth vector, ranked by inner product of the quantized weights."""
    vectors = block_search.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return block_search.search(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.weights, d.weights)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows that also occur in an earlier document, and hash the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substring_dedup.remove_duplicate_substrings(
        documents, settings.WINDOW_WORDS
    )
    return deduplicated.withColumn(
        "kept", array_remove(split(coalesce("text", lit("")), r"\s"), "")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS content FROM words
), repeats AS (
    SELECT *, place + 13 <= n_words AND min(doc_id) OVER (PARTITION BY content) < doc_id AS is_repeat FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
    ) AS is_removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, with a model trained without the 25% marked ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = language_id.LanguageModel.fit(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = page_differencing.extract_main_text(
        read_table(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count (cosine similarity >= 0.9), connected component and ``kept`` flag."""
    linked = pivot_index.link_near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and check that decoding round-trips."""
    table = PieceTable.load(resolve_tokenizer_path(settings.PIECE_MODEL))
    encoded = piece_lattice.encode(
        read_table(spark, data_dir, "documents"), table, is_stored=True
    )
    round_trips = piece_lattice.decode(col("ids"), table).eqNullSafe(col("text"))
    return encoded.select(
        "doc_id",
        "ids",
        array_size("ids").alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each chunk's position and a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = resolve_tokenizer_path(settings.PACKING_TOKENIZER)
    chunks = packing.pack_along_curve(
        documents, tokenizer, settings.END_ID, settings.SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(
        documents, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and return each document's group size and highest duplicate id."""
    groups = exact_dedup.group_exact_duplicates(
        read_table(spark, data_dir, "documents"), fold_case=True
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", digest, "in_history"
    )


EXACT_COPY_GROUPS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256, 2 * keep_id > (SELECT min(doc_id) + max(doc_id) FROM texts) AS in_history
FROM texts WINDOW equal AS (PARTITION BY content)
"""
