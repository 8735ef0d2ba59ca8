"""Span-level language identification for mixed-language text.

A word's candidates are the languages that use its script. Naive Bayes over character n-grams scores the word for each
candidate, and Viterbi decoding picks the label sequence with the highest total score, minus a penalty for every
language switch. A document's language is the one whose spans contain the most letters.

Words are scored and decoded in bounded slices, and the decoder state is carried across slices. A long text therefore
needs only a few values per word in memory, regardless of the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from tastemap.llm.batches import (
    as_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    to_struct_array,
)
from tastemap.llm.frames import with_struct_fields
from tastemap.llm.scripts import MAX_NGRAM, N_SCRIPTS, Words

UNDETERMINED = "und"
# N-grams are hashed to this many bits, or fewer if the model would exceed the size limit for collecting and
# broadcasting. The reduction starts at 257 languages and drops one bit each time the language count doubles.
FEATURE_BITS = 17
MAX_MODEL_BYTES = 2**27
# A language is considered to use a script if that script accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01

# Cap on one word's evidence against a candidate, so that a single name or loanword doesn't start a new span.
_MAX_WORD_EVIDENCE = 8.0
_RULED_OUT = -1000.0
_SMOOTHING = 0.5
# Approximate number of scores a task holds in memory at once, one per language and code point or word.
_CELLS_PER_SLICE = 2**21
# Bytes of text a task splits into words at once. Up to 16 such chunks are decoded together.
_PART_BYTES = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with n-gram log probabilities per language and a mask of the scripts each language uses."""

    languages: tuple[str, ...]
    weights: np.ndarray
    is_written_in: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> LanguageModel:
        """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

        Without such rows, the model has no languages. Any number of languages is supported; see ``FEATURE_BITS``.
        """
        labelled_df = labelled_df.select("text", "lang").filter(col("lang").isNotNull())
        languages = sorted(
            row.lang for row in labelled_df.select("lang").distinct().collect()
        )
        n_bits = int(
            np.clip(
                (MAX_MODEL_BYTES // (4 * len(languages) or 1)).bit_length() - 1,
                1,
                FEATURE_BITS,
            )
        )
        count_features = partial(_count_features, languages=languages, n_bits=n_bits)
        counts_df = labelled_df.mapInArrow(
            count_features, "language int, feature int, n long"
        )
        totals = counts_df.groupBy("language", "feature").sum("n").toArrow()
        lang_ids, feature_ids, counts = (column.to_numpy() for column in totals.columns)

        seen_lang_ids, lang_ids = np.unique(lang_ids, return_inverse=True)
        script_counts = np.zeros((N_SCRIPTS, len(seen_lang_ids)))
        is_script = feature_ids < N_SCRIPTS
        script_counts[feature_ids[is_script], lang_ids[is_script]] = counts[is_script]
        lang_ids = lang_ids[~is_script]
        ngram_ids = feature_ids[~is_script] - N_SCRIPTS
        counts = counts[~is_script]
        vocab = np.unique(ngram_ids)
        denominators = np.bincount(
            lang_ids, counts, len(seen_lang_ids)
        ) + _SMOOTHING * len(vocab)
        weights = np.zeros((2**n_bits + 1, len(seen_lang_ids)), dtype=np.float32)
        weights[vocab] = np.log(_SMOOTHING / denominators) / MAX_NGRAM
        weights[ngram_ids, lang_ids] = (
            np.log((counts + _SMOOTHING) / denominators[lang_ids]) / MAX_NGRAM
        )
        is_written_in = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
        return cls(
            tuple(languages[index] for index in seen_lang_ids), weights, is_written_in
        )

    def word_scores(self, words: Words) -> Iterator[np.ndarray]:
        """Yield each word's log likelihood per language, relative to its best candidate; 0 for an unknown script.

        Words are yielded in order, one slice at a time.
        """
        n_scored = 0
        for scores in filter(len, self._likelihoods(words)):
            is_candidate = self.is_written_in.take(
                words.script[n_scored : n_scored + len(scores)], axis=0
            )
            best_scores = _row_max(np.where(is_candidate, scores, -np.inf))
            scores = np.where(
                is_candidate,
                np.maximum(scores - best_scores[:, None], -_MAX_WORD_EVIDENCE),
                _RULED_OUT,
            )
            n_scored += len(scores)
            yield scores * np.isfinite(best_scores)[:, None]

    def _likelihoods(self, words: Words) -> Iterator[np.ndarray]:
        """Yield word log likelihoods per slice of code points, carrying over the last word as it may be incomplete."""
        features = list(words.features(len(self.weights).bit_length() - 1))
        slice_size = _CELLS_PER_SLICE // max(len(self.languages), 1) + 1
        last_word = self.weights[:0]
        for offset in range(0, len(words.letters), slice_size):
            char_scores = sum(
                self.weights.take(ngrams[offset : offset + slice_size], axis=0)
                for ngrams in features
            )
            word_starts = (
                words.begin[
                    slice(*np.searchsorted(words.begin, [offset, offset + slice_size]))
                ]
                - offset
            )
            last_word = last_word + char_scores[
                : word_starts[0] if len(word_starts) else None
            ].sum(axis=0)
            word_totals = np.concatenate(
                [last_word, np.add.reduceat(char_scores, word_starts)]
            )
            yield word_totals[:-1]
            last_word = word_totals[-1:]
        yield last_word


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` and the per-language ``spans`` to ``documents``.

    Each span has a ``lang`` and zero-based ``start`` and ``end`` code point offsets that enclose its words. ``score``
    is the fraction of the text's letters that are in spans of ``lang_pred`` and in one of its scripts, with each span
    weighted by its confidence. Ties go to the language that sorts first.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model has no
    languages. Texts in unknown scripts score 0. Long texts are not truncated. The result depends only on the text,
    so duplicate rows get the same result. Other columns are preserved, and empty input gives empty output.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(vars(model))
    batch_bytes = min(
        16 * _PART_BYTES, 16 * _CELLS_PER_SLICE // max(len(model.languages), 1) + 1
    )

    @arrow_udf(
        "lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>"
    )
    def predict_udf(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**model_broadcast.value)
        batches = (texts[chunk] for chunk in slice_by_bytes(texts, batch_bytes))
        return pa.concat_arrays(
            [
                _predict_languages(batch, local_model, switch_penalty)
                for batch in batches
            ]
        )

    return with_struct_fields(documents, predict_udf("text"))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Run :func:`identify_languages` and keep documents with a detected language scoring at least ``min_score``.

    The default drops texts in unknown scripts and even mixes of three known languages, but keeps even mixes of two.
    """
    return identify_languages(documents, model).filter(
        (size("spans") > 0) & (col("score") >= min_score)
    )


def viterbi_spans(
    score_slices: Iterable[np.ndarray], lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode concatenated texts and return each span's first word index and label, in order.

    ``score_slices`` holds the word scores and may be split at any word, regardless of text boundaries.
    """
    text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    last_words = lengths_to_offsets(lengths)[1:][lengths > 0] - 1
    best_labels, span_starts = _viterbi_forward(
        score_slices, text_starts, lengths.sum(), penalty
    )
    span_ends = [last_words]
    while len(last_words):
        has_prev_span = span_starts[last_words] > text_starts
        text_starts = text_starts[has_prev_span]
        last_words = span_starts[last_words][has_prev_span] - 1
        span_ends.append(last_words)
    span_ends = np.sort(np.concatenate(span_ends))
    return span_starts[span_ends], best_labels[span_ends]


def _viterbi_forward(
    score_slices: Iterable[np.ndarray], begins: np.ndarray, n_words: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each word, return the label and first word index of the last span on the best path ending at that word."""
    best_labels, span_starts = np.zeros((2, n_words), dtype=np.int64)
    offset = 0
    prev_scores = 0.0
    prev_starts = np.zeros(1, dtype=np.int64)
    for scores in filter(len, score_slices):
        (n, n_labels), scores = scores.shape, scores.T.copy()
        text_starts = (
            begins[slice(*np.searchsorted(begins, [offset, offset + n]))] - offset
        )
        if 0 in text_starts[:1]:
            prev_starts = np.full(n_labels, offset)
        else:
            scores[:, 0] += np.maximum(prev_scores, -penalty)
            text_starts = np.insert(text_starts, 0, 0)
            prev_starts = np.where(prev_scores < -penalty, offset, prev_starts)
        path_scores = _relative_path_scores(
            scores, text_starts, np.diff(text_starts, append=n), penalty
        )

        # A path switches to a label when that label trailed the best path by more than the penalty at the previous word.
        is_span_start = np.roll(path_scores < -penalty, 1, axis=1)
        is_span_start[:, text_starts] = True
        starts_by_label = is_span_start * np.arange(offset, offset + n)
        starts_by_label[:, 0] = prev_starts
        np.maximum.accumulate(starts_by_label, axis=1, out=starts_by_label)
        best_labels[offset : offset + n] = slice_labels = path_scores.argmax(axis=0)
        span_starts[offset : offset + n] = starts_by_label[slice_labels, np.arange(n)]
        offset = offset + n
        prev_scores = path_scores[:, -1].copy()
        prev_starts = starts_by_label[:, -1].copy()
    return best_labels, span_starts


def _relative_path_scores(
    scores: np.ndarray, begins: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score per label and word, relative to that word's best label. Vectorized across texts."""
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps = np.repeat(np.arange(len(n_active)), n_active)
    text_ranks = concat_ranges(np.zeros_like(n_active), n_active)
    step_order = begins[longest_first][text_ranks] + steps
    totals = scores.take(step_order, axis=1)
    prev_scores = np.zeros((len(totals), len(lengths)), dtype=scores.dtype)
    for begin, end in pairwise(lengths_to_offsets(n_active).tolist()):
        prev_scores = (
            np.maximum(prev_scores[:, : end - begin], -penalty) + totals[:, begin:end]
        )
        prev_scores -= np.maximum.reduce(prev_scores)
        totals[:, begin:end] = prev_scores
    path_scores = np.empty_like(totals)
    path_scores[:, step_order] = totals
    return path_scores


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    texts = texts if model.languages else pa.nulls(len(texts), texts.type)
    word_chunks = [
        Words(as_strings(texts[chunk])) for chunk in slice_by_bytes(texts, _PART_BYTES)
    ]
    word_metadata = (
        (
            words.begin - words.text_begins[words.row],
            words.length,
            words.script,
            words.n_words,
        )
        for words in word_chunks
    )
    word_starts, n_letters, scripts, n_words = map(np.concatenate, zip(*word_metadata))

    def compute_scores() -> Iterator[np.ndarray]:
        return _coalesce_slices(
            scores for words in word_chunks for scores in model.word_scores(words)
        )

    # The scores are needed twice. Cache them if they fit in a few slices; otherwise recompute them.
    cached_scores = (
        list(compute_scores())
        if len(word_starts) * len(model.languages) <= 4 * _CELLS_PER_SLICE
        else None
    )
    span_starts, labels = viterbi_spans(
        cached_scores or compute_scores(), n_words, penalty
    )
    confidence = _span_confidence(
        cached_scores or compute_scores(), span_starts, labels
    )
    span_lengths = np.diff(span_starts, append=len(word_starts))
    rows = np.searchsorted(lengths_to_offsets(n_words), span_starts, side="right") - 1
    span_ends = span_starts + span_lengths - 1
    n_script_letters = np.add.reduceat(
        n_letters * model.is_written_in[scripts, np.repeat(labels, span_lengths)],
        span_starts,
    )

    # The last column represents UNDETERMINED and is the maximum only for texts without spans.
    lang_scores = np.full((len(texts), len(model.languages) + 1), -2.0)
    lang_scores[:, -1], lang_scores[rows, labels] = -1, 0
    np.add.at(lang_scores, (rows, labels), confidence * n_script_letters)
    n_text_letters = np.diff(lengths_to_offsets(n_letters)[lengths_to_offsets(n_words)])
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    spans = to_struct_array(
        lang=lang_codes.take(labels),
        start=word_starts[span_starts].astype(np.int64),
        end=(word_starts[span_ends] + n_letters[span_ends]).astype(np.int64),
    )
    return to_struct_array(
        lang_pred=lang_codes.take(lang_scores.argmax(axis=1)),
        score=np.clip(lang_scores.max(axis=1) / np.maximum(n_text_letters, 1), 0, 1),
        spans=to_list_array(spans, np.bincount(rows, minlength=len(texts))),
    )


def _coalesce_slices(score_slices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small slices so that the decoder can vectorize across many texts."""
    buffer, n_cells = [], 0
    for scores in score_slices:
        buffer.append(scores)
        n_cells += scores.size
        if n_cells >= _CELLS_PER_SLICE:
            yield np.concatenate(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _span_confidence(
    score_slices: Iterable[np.ndarray], span_starts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each span's label given all its words."""
    confidence = np.zeros(len(span_starts))
    offset = 0
    prev_evidence = 0.0
    for scores in score_slices:
        span_ids = np.arange(
            np.searchsorted(span_starts, offset + 1) - 1,
            np.searchsorted(span_starts, offset + len(scores)),
        )
        evidence = np.add.reduceat(
            scores, np.maximum(span_starts[span_ids] - offset, 0), dtype=np.float64
        )
        evidence[0] += prev_evidence * (span_starts[span_ids[0]] < offset)
        confidence[span_ids] = np.exp(
            evidence[np.arange(len(span_ids)), labels[span_ids]]
            - np.logaddexp.reduce(evidence, axis=1)
        )
        offset = offset + len(scores)
        prev_evidence = evidence[-1]
    return confidence


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str], n_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count letters per script and n-grams for each batch and language. N-gram ids are offset by ``N_SCRIPTS``."""
    lang_to_id = {language: index for index, language in enumerate(languages)}
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(N_SCRIPTS + 2**n_bits, dtype=np.int64)
            for chunk in slice_by_bytes(texts, _PART_BYTES):
                words = Words(as_strings(texts[chunk]))
                np.add.at(counts, words.script, words.length)
                for ngrams in words.features(n_bits):
                    counts[N_SCRIPTS:] += np.bincount(ngrams, minlength=2**n_bits)[
                        : 2**n_bits
                    ]
            feature_ids = np.flatnonzero(counts).astype(np.int32)
            lang_ids = np.full_like(feature_ids, lang_to_id[language.as_py()])
            yield pa.record_batch(
                {"language": lang_ids, "feature": feature_ids, "n": counts[feature_ids]}
            )


def _row_max(matrix: np.ndarray) -> np.ndarray:
    """Return the maximum of each row. Reducing column by column is much faster for a narrow matrix."""
    return np.ascontiguousarray(matrix.T).max(axis=0, initial=-np.inf)
