"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., EACL 2017; Bojanowski et al., TACL 2017).

A text is represented as a bag of the hashed character n-grams of its words. The n-gram embeddings are averaged, and a
linear softmax layer maps the average to a probability. The embeddings and the layer are trained jointly. An unseen
misspelling shares most of its n-grams, and therefore most of its embeddings, with the intended word.

Spark draws a bounded sample of the labelled texts, NumPy fits the model on it, and tasks score each text in full.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.batches import (
    Texts,
    make_batch_udf,
    broadcast,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    segmented_sum,
    to_string_list,
)
from tenderloom.llm.columns import append_struct_fields, text_or_empty
from tenderloom.llm.words import (
    Alphabet,
    Words,
    build_alphabet,
    hash_character_ngrams,
    unicode_classes,
)
from tenderloom.storage.scratch import stage

NGRAM_SIZES = range(3, 8)
BUCKET_BITS = 21

# A bucket gets an embedding only if its G statistic and its rate ratio between the classes reach these thresholds in
# the sample. All other buckets keep the zero vector, which prevents the model from memorising the training texts.
_MIN_EVIDENCE = 20.0
_MIN_RATE_RATIO = 4.0
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-7
_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding `vectors` for the selected n-gram `buckets`, and softmax `weights` and `bias` for classes 0 and 1."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 24 << 20,
    dimensions: int = 16,
    epochs: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    The sample is selected by hash and limited to `max_examples` texts and `max_bytes` in total. Texts are deduplicated
    per label, and null labels and null ids are ignored. If either class is missing from the sample, every text gets
    the same score: the fraction of toxic examples, smoothed by adding one non-toxic example.
    """
    sample = sample_training_examples(docs, labels, max_examples, max_bytes, seed)
    texts = sample["text"].combine_chunks()
    targets = sample["toxic"].to_numpy()
    if targets.all() or not targets.any():
        class_counts = np.array(
            [len(targets) - targets.sum() + 1, targets.sum() + 1e-9]
        )
        return ToxicityModel(
            np.zeros(0, int),
            np.zeros((0, dimensions)),
            np.zeros((dimensions, 2)),
            np.log(class_counts),
        )
    alphabet = _build_alphabet()
    word_chunks = [
        Words.of(Texts.of(to_string_list(texts[chunk])), alphabet)
        for chunk in chunk_slices(texts)
    ]
    buckets = _select_discriminative_buckets(
        word_chunks, [targets[chunk] for chunk in chunk_slices(texts)]
    )
    return ToxicityModel(
        buckets,
        *_fit(_Bags.of(word_chunks, buckets), targets, dimensions, epochs, seed),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted`, 1 if `score >= threshold`, else 0.

    Only the text column is read. Null texts and texts without words are scored from the softmax bias alone.
    """
    spark = docs.sparkSession
    # Averaging and the output layer are both linear, so each embedding is reduced to its log-odds before broadcasting.
    log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
    log_odds[model.buckets] = model.vectors @ np.diff(model.weights).ravel()
    broadcast_model = broadcast(spark, (_build_alphabet(), log_odds))
    bias = np.diff(model.bias).item()

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        probability = _sigmoid(_mean_over_ngrams(texts, *broadcast_model.value) + bias)
        return probability, (probability >= threshold).astype(np.int32)

    return append_struct_fields(
        docs,
        ["text"],
        make_batch_udf(spark, score_batch, "score double, predicted int", 2 << 20)(
            "text"
        ),
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int = 0
) -> pa.Table:
    """Sample distinct (`text`, `toxic`) pairs, returned in an order independent of ids and partitioning."""
    valid_labels = (
        labels.filter(F.isnotnull("doc_id"))
        .select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "toxic")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample_hash = F.xxhash64(F.lit(seed), "text", "toxic").alias("draw")
    size = F.octet_length("text").alias("size")
    examples = stage(
        labelled.select("text", "toxic", sample_hash, size)
        .filter(F.col("size") <= max_bytes)
        .distinct()
    )
    candidates = (
        examples.select("draw", "size")
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
        .sort_by("draw")
    )
    selected_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    cutoff_hash = int(selected_hashes[-1]) if len(selected_hashes) else None
    return (
        examples.filter(F.col("draw") <= F.lit(cutoff_hash)).toArrow().sort_by("draw")
    )


@dataclass(frozen=True)
class _Bags:
    """A CSR matrix of texts by embeddings. `share` is the fraction of a text's n-grams that map to each `vector`."""

    offsets: np.ndarray
    vector: np.ndarray
    share: np.ndarray
    vector_count: int

    @classmethod
    def of(cls, word_chunks: list[Words], buckets: np.ndarray) -> "_Bags":
        bucket_to_vector = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_vector[buckets] = np.arange(len(buckets))
        rows = (cls._rows(words, bucket_to_vector) for words in word_chunks)
        lengths, vector_ids, frequencies = map(np.concatenate, zip(*rows, strict=True))
        return cls(lengths_to_offsets(lengths), vector_ids, frequencies, len(buckets))

    @staticmethod
    def _rows(
        words: Words, bucket_to_vector: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ngrams = hash_character_ngrams(words.vocabulary, NGRAM_SIZES, BUCKET_BITS)
        word_ids, buckets = map(np.concatenate, zip(*ngrams, strict=True))
        bag_sizes = segmented_sum(
            np.bincount(word_ids, minlength=len(words.vocabulary))[words.entry],
            words.offsets,
        )
        selected = np.flatnonzero(bucket_to_vector[buckets] >= 0)
        vector_ids_by_word = bucket_to_vector[
            buckets[selected[np.argsort(word_ids[selected], kind="stable")]]
        ]
        vectors_per_word = np.bincount(
            word_ids[selected], minlength=len(words.vocabulary)
        )
        vector_ids = vector_ids_by_word[
            concat_ranges(
                lengths_to_offsets(vectors_per_word)[words.entry],
                vectors_per_word[words.entry],
            )
        ]
        text_ids = np.repeat(words.text_numbers(), vectors_per_word[words.entry])
        pair_keys, counts = np.unique(
            text_ids << BUCKET_BITS | vector_ids, return_counts=True
        )
        text_ids, vector_ids = np.divmod(pair_keys, 1 << BUCKET_BITS)
        return (
            np.bincount(text_ids, minlength=len(bag_sizes)),
            vector_ids,
            counts / bag_sizes[text_ids],
        )

    def average(self, vector_values: np.ndarray) -> np.ndarray:
        return segmented_sum(vector_values[self.vector] * self.share, self.offsets)

    def spread_back(self, text_gradients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.vector,
            np.repeat(text_gradients, np.diff(self.offsets)) * self.share,
            self.vector_count,
        )


def _fit(
    bags: _Bags, targets: np.ndarray, dimensions: int, epochs: int, seed: int
) -> list[np.ndarray]:
    """Jointly fit the embeddings, weights and bias with full-batch Adam to minimise cross-entropy."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((bags.vector_count, dimensions))
    weights = rng.normal(size=(dimensions, 2))
    bias = np.zeros(2)
    parameters = [vectors, weights, bias]
    class_signs = np.array([-1.0, 1.0])
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for epoch in range(1, epochs + 1):
        # A softmax over two classes is the sigmoid of the difference of their logits.
        error = (
            _sigmoid(bags.average(vectors @ weights @ class_signs) + bias @ class_signs)
            - targets
        ) / len(targets)
        logit_gradient = np.outer(bags.spread_back(error), class_signs)
        gradients = (
            logit_gradient @ weights.T + _WEIGHT_DECAY * vectors,
            vectors.T @ logit_gradient + _WEIGHT_DECAY * weights,
            error.sum() * class_signs,
        )
        learning_rate = _LEARNING_RATE * (1 - (epoch - 1) / epochs)
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += (
                (1 - _ADAM_DECAYS[0])
                / (1 - _ADAM_DECAYS[0] ** epoch)
                * (gradient - first_moment)
            )
            second_moment += (
                (1 - _ADAM_DECAYS[1])
                / (1 - _ADAM_DECAYS[1] ** epoch)
                * (gradient**2 - second_moment)
            )
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)
    return parameters


def _select_discriminative_buckets(
    word_chunks: list[Words], target_chunks: list[np.ndarray]
) -> np.ndarray:
    """Select the buckets whose frequency differs between the classes, counting each word at most once per text."""
    bucket_counts = np.zeros((2, 1 << BUCKET_BITS))
    for words, targets in zip(word_chunks, target_chunks, strict=True):
        vocab_size = len(words.vocabulary)
        pair_keys = np.sort(words.text_numbers() * vocab_size + words.entry)
        text_ids, vocab_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size
        )
        doc_frequencies = (
            np.bincount(
                targets[text_ids] * vocab_size + vocab_ids, minlength=2 * vocab_size
            )
            .reshape(2, vocab_size)
            .astype(float)
        )
        for word_ids, buckets in hash_character_ngrams(
            words.vocabulary, NGRAM_SIZES, BUCKET_BITS
        ):
            for label in (0, 1):
                np.add.at(
                    bucket_counts[label], buckets, doc_frequencies[label][word_ids]
                )
    seen_buckets = np.flatnonzero(bucket_counts.any(axis=0))
    observed = bucket_counts[:, seen_buckets]
    expected = np.outer(observed.sum(axis=1) + 1, observed.sum(axis=0)) / (
        observed.sum() + 2
    )
    rates = observed / expected
    g_statistic = 2 * (observed * np.log(np.where(observed > 0, rates, 1))).sum(axis=0)
    meets_rate_ratio = rates.max(axis=0) >= _MIN_RATE_RATIO * rates.min(axis=0)
    # Small samples cannot reach the default threshold, so cap it at a third of the best candidate's G statistic.
    return seen_buckets[
        meets_rate_ratio
        & (
            g_statistic
            >= min(_MIN_EVIDENCE, g_statistic[meets_rate_ratio].max(initial=0) / 3)
        )
    ]


def _mean_over_ngrams(
    texts: pa.Array, alphabet: Alphabet, bucket_values: np.ndarray
) -> np.ndarray:
    words = Words.of(Texts.of(to_string_list(texts)), alphabet)
    sums, counts = np.zeros((2, len(words.vocabulary)))
    for word_ids, buckets in hash_character_ngrams(
        words.vocabulary, NGRAM_SIZES, BUCKET_BITS
    ):
        sums += np.bincount(word_ids, bucket_values[buckets], len(sums))
        counts += np.bincount(word_ids, minlength=len(counts))
    return segmented_sum(sums[words.entry], words.offsets) / np.maximum(
        segmented_sum(counts[words.entry], words.offsets), 1
    )


def _build_alphabet() -> Alphabet:
    """Build an alphabet that treats digits as word characters, since they are often substituted for letters."""
    return build_alphabet(np.isin(unicode_classes(), list("LMN")))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
