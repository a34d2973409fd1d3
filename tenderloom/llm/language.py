"""Language identification with span-level labels for mixed-language text.

Each word's script restricts its candidate languages. Words are scored against each candidate using character n-grams,
and Viterbi decoding finds the best label sequence for the whole text, with a penalty for each language switch.
Training pre-aggregates n-gram counts per partition and sums them in one small shuffle; inference needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.batches import (
    Texts,
    make_batch_udf,
    limit_arrow_batch_size,
    broadcast,
    lengths_to_offsets,
    chunk_slices,
    segmented_sum,
    to_string_list,
)
from tenderloom.llm.columns import append_struct_fields
from tenderloom.llm.scripts import SCRIPT_COUNT, script_alphabet
from tenderloom.llm.words import Alphabet, Words, hash_character_ngrams, unicode_classes

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 6)
MAX_LANGUAGES = 4096

# Cap languages * n-gram buckets at 2^23 entries, which limits the model to 32 MiB.
_MODEL_BITS = 23
_MAX_BUCKET_BITS = 18
_CHUNK_BYTES = 3 << 20
_SCORE_BYTES = 24 << 20
_MIN_SCRIPT_SHARE = 0.05
_POOLED_WEIGHT = 0.01
_EXCLUDED_SCORE = -1e6
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages`, their `log_probability` per n-gram bucket, and a `candidates` mask per script."""

    languages: list[str]
    log_probability: np.ndarray
    candidates: np.ndarray


def train_languages(docs: DataFrame) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`, for up to `MAX_LANGUAGES` languages.

    A language is a candidate for any script with at least 5% of its letters. Languages with no letters are dropped.
    """
    spark = docs.sparkSession
    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    bucket_bits = min(_MAX_BUCKET_BITS, _MODEL_BITS - (len(languages) - 1).bit_length())
    splitter_bc = broadcast(spark, _make_script_splitter())
    limit_arrow_batch_size(spark)
    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count_features(
            batches, splitter_bc.value, languages, bucket_bits
        ),
        "language int, feature int, count bigint",
    )
    totals = partial_counts_df.groupBy("language", "feature").sum("count").toArrow()
    language_ids, feature_ids, feature_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros((SCRIPT_COUNT + (1 << bucket_bits), len(languages)), np.float32)
    counts[feature_ids, language_ids] = feature_counts
    return _estimate_model(languages, counts[:SCRIPT_COUNT], counts[SCRIPT_COUNT:])


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 25.0
) -> DataFrame:
    """Add `spans`, `lang_pred` and `score` columns, computed from `text` alone.

    Each span has a `lang` and a zero-based code point range [`start`, `end`). Each language switch costs
    `switch_penalty` nats. `lang_pred` is the language with the most letters, with ties broken by name. `score`, in
    [0, 1], is that language's share of the letters times the probability that they belong to it. Null text and text
    with no letters yield `und`, score 0 and no spans, as does all text if the model has no languages.
    Words in a script with no candidate language inherit the language of their neighbours.
    """
    spark = docs.sparkSession
    splitter_and_model_bc = broadcast(spark, (_make_script_splitter(), model))
    chunk_bytes = min(_CHUNK_BYTES, _SCORE_BYTES // max(1, len(model.languages)))
    predict_udf = make_batch_udf(
        spark,
        lambda texts: _predict_batch(
            texts, *splitter_and_model_bc.value, switch_penalty
        ),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    return append_struct_fields(docs, ["text"], predict_udf("text"))


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the state (column index) of each row of `scores` on its sequence's best path, with `penalty` per switch.

    `offsets` delimits the sequences. Rows are packed in time-major order, longest sequence first, so each step of the
    Viterbi recursion is a single slice operation vectorised across all sequences.
    """
    lengths = np.diff(offsets)
    n_states = scores.shape[1]
    timesteps = np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    step_offsets = lengths_to_offsets(np.bincount(timesteps))
    packed_indices = step_offsets[timesteps] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in zip(
            step_offsets.tolist(), pairwise(step_offsets[1:].tolist()), strict=False
        )
    ]
    forward = np.empty((n_states, len(scores)), scores.dtype)
    forward[:, packed_indices] = scores.T
    for prev_step, curr_step in step_slices:
        prev_scores = forward[:, prev_step]
        forward[:, curr_step] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    path = forward.argmax(axis=0)
    keep_state = forward - forward.max(axis=0) >= -penalty
    indices = np.arange(len(scores))
    for prev_step, curr_step in reversed(step_slices):
        np.copyto(
            path[prev_step],
            path[curr_step],
            where=keep_state[path[curr_step], indices[prev_step]],
        )
    return path[packed_indices]


@dataclass(frozen=True)
class _WordSplitter:
    alphabet: Alphabet
    is_letter: np.ndarray

    def split(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the words that contain a letter, plus the script and letter count of each vocabulary entry."""
        words = Words.of(Texts.of(to_string_list(texts)), self.alphabet)
        code_points = words.vocabulary.points
        offsets = words.vocabulary.offsets
        letter_counts = segmented_sum(self.is_letter[code_points], offsets)
        return (
            words if letter_counts.all() else words.only(letter_counts > 0),
            self.alphabet.kind[code_points[offsets[:-1]]],
            letter_counts,
        )


def _make_script_splitter() -> _WordSplitter:
    return _WordSplitter(script_alphabet(), unicode_classes() == "L")


def _count_features(
    batches: Iterator[pa.RecordBatch],
    splitter: _WordSplitter,
    languages: list[str],
    bucket_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature counts per language: letter counts per script, followed by n-gram buckets."""
    totals = defaultdict(lambda: np.zeros(SCRIPT_COUNT + (1 << bucket_bits), np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                words, script_ids, letter_counts = splitter.split(texts[chunk])
                word_counts = np.bincount(words.entry, minlength=len(letter_counts))
                np.add.at(totals[language], script_ids, word_counts * letter_counts)
                for word_ids, bucket_ids in hash_character_ngrams(
                    words.vocabulary, NGRAM_SIZES, bucket_bits
                ):
                    np.add.at(
                        totals[language][SCRIPT_COUNT:],
                        bucket_ids,
                        word_counts[word_ids],
                    )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        language_ids = np.full_like(feature_ids, languages.index(language))
        yield pa.record_batch(
            {
                "language": language_ids,
                "feature": feature_ids,
                "count": counts[feature_ids],
            }
        )


def _estimate_model(
    languages: list[str], letter_counts: np.ndarray, ngram_counts: np.ndarray
) -> LanguageModel:
    """Estimate the model from counts, smoothing with the pooled distribution so unseen n-grams favour no language."""
    observed = letter_counts.any(axis=0)
    letter_counts = letter_counts[:, observed]
    frequency = ngram_counts[:, observed] / ngram_counts[:, observed].sum(
        axis=0, dtype=float
    )
    pooled = (frequency.sum(axis=1, keepdims=True) + 1 / len(frequency)) / (
        observed.sum() + 1
    )
    probability = (1 - _POOLED_WEIGHT) * frequency + _POOLED_WEIGHT * pooled
    return LanguageModel(
        languages=[
            language
            for language, has_letters in zip(languages, observed, strict=True)
            if has_letters
        ],
        log_probability=np.ascontiguousarray(np.log(probability).T, np.float32),
        candidates=letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0),
    )


def _score_words(
    vocabulary: Texts, script_ids: np.ndarray, model: LanguageModel, penalty: float
) -> np.ndarray:
    """Return each word's log-likelihood per language, relative to its best-scoring language.

    Candidate scores are clipped so that no single word can outweigh the switch penalty.
    """
    bucket_bits = (model.log_probability.shape[1] - 1).bit_length()
    scores = np.zeros((len(model.languages), len(vocabulary)))
    for word_ids, bucket_ids in hash_character_ngrams(
        vocabulary, NGRAM_SIZES, bucket_bits
    ):
        for language_id in np.flatnonzero(
            model.candidates[np.unique(script_ids)].any(axis=0)
        ):
            scores[language_id] += np.bincount(
                word_ids,
                model.log_probability[language_id][bucket_ids],
                len(vocabulary),
            )
    # N-grams of different sizes cover the same characters, so average over the sizes instead of summing.
    candidates = model.candidates[script_ids].T
    scores = np.where(candidates, scores / len(NGRAM_SIZES), scores.min(initial=0))
    excluded_scores = np.where(candidates.any(axis=0), _EXCLUDED_SCORE, 0)
    relative_scores = np.where(
        candidates,
        np.maximum(scores - scores.max(axis=0), -penalty / 2),
        excluded_scores,
    )
    return np.ascontiguousarray(relative_scores.T, np.float32)


def _predict_batch(
    texts: pa.Array, splitter: _WordSplitter, model: LanguageModel, penalty: float
) -> tuple:
    n_texts = len(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    if not model.languages:
        return [UNDETERMINED] * n_texts, [0.0] * n_texts, [[]] * n_texts
    words, script_ids, letter_counts = splitter.split(texts)
    scores = _score_words(words.vocabulary, script_ids, model, penalty).take(
        words.entry, axis=0
    )
    path = viterbi_decode(scores, words.offsets, penalty)

    span_bounds = np.union1d(np.flatnonzero(np.diff(path)) + 1, words.offsets)
    first_word = span_bounds[:-1]
    last_word = span_bounds[1:] - 1
    text_ids = np.searchsorted(words.offsets, first_word, side="right") - 1
    language_ids = path[first_word]
    span_ends = (
        words.start[last_word] + words.vocabulary.lengths[words.entry[last_word]]
    )
    spans = pa.StructArray.from_arrays(
        [words.start[first_word], span_ends, labels.take(language_ids)],
        ["start", "end", "lang"],
    )

    letter_totals, log_likelihoods = np.zeros((2, n_texts, len(model.languages)))
    np.add.at(
        letter_totals,
        (text_ids, language_ids),
        segmented_sum(letter_counts[words.entry], span_bounds),
    )
    primary_language = letter_totals.argmax(axis=1)
    is_primary = language_ids == primary_language[text_ids]
    np.add.at(
        log_likelihoods,
        text_ids[is_primary],
        segmented_sum(scores, span_bounds)[is_primary],
    )
    confidence = np.exp(
        log_likelihoods[np.arange(n_texts), primary_language]
        - np.logaddexp.reduce(log_likelihoods, axis=1)
    )
    return (
        labels.take(
            np.where(letter_totals.any(axis=1), primary_language, len(model.languages))
        ),
        confidence
        * letter_totals.max(axis=1)
        / np.maximum(letter_totals.sum(axis=1), 1),
        pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_ids, minlength=n_texts)).astype(
                np.int32
            ),
            spans,
        ),
    )
