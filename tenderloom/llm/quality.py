"""Quality filtering by base rules and by a hashed n-gram likelihood ratio (after Xie et al., NeurIPS 2023).

Tokens and pairs of neighbouring tokens are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from trusted texts and one from the raw corpus. A document's score is the mean log-ratio of the two over its
n-grams: around zero or above for text like the trusted one, far below for patterns that only the raw corpus has.

Everything runs in built-in functions. Counts are summed in each task before their one small shuffle, and scoring
shuffles nothing, since the model is a constant of one number per bucket.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.columns import (
    stash_columns,
    text_or_empty,
    restore_columns,
    with_columns_evaluated_once,
)
from tenderloom.operators.lookup import lookup

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = f"[^{re.escape(string.whitespace)}]+"
_TOKEN_PATTERN = f"[^{re.escape(string.whitespace + string.punctuation)}]+|[{re.escape(string.punctuation)}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, buckets: int = 10_000
) -> list[float]:
    """For each bucket, the log-ratio of its probability in the `trusted` texts to that in the `raw` ones.

    Every whole `text` of both is counted. The raw multinomial is smoothed by one count per bucket, and the trusted
    one by as many counts drawn from the raw one. So little trusted text gives cautious ratios, and none gives zeros.
    """
    texts = raw.select("text", F.lit(False).alias("trusted")).union(
        trusted.select("text", F.lit(True))
    )
    return _compute_log_ratios(*_count_ngrams_by_bucket(texts, buckets))


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, buckets: int = 10_000
) -> list[float]:
    """`fit_log_ratios` in one pass over `docs`, trusting those whose `doc_id` has a `quality` of 1 in `labels`.

    One such label is enough, and further ones add no weight. A document without an id is never trusted.
    """
    good = (
        labels.filter((F.col("quality") == 1) & F.isnotnull("doc_id"))
        .select("doc_id", "quality")
        .distinct()
    )
    texts = lookup(docs.select("doc_id", "text"), good, ["doc_id"])
    others, trusted = _count_ngrams_by_bucket(
        texts.select("text", F.isnotnull("quality").alias("trusted")), buckets
    )
    return _compute_log_ratios(
        [sum(counts) for counts in zip(others, trusted, strict=True)], trusted
    )


def judge_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    threshold: float = -0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the `STATISTICS`, `base_failed`, `log_ratio` and `kept`.

    Words are the runs between ASCII white space, and `word_chars` counts their code points. `n_symbols` counts the
    characters `#*$%&|<>`, `n_dup_lines` the lines with a word that equal an earlier line, and `n_repeat_words` the
    words inside any run of three that the text has more than once. A document fails the base rules with fewer than
    `min_words` words or more than `max_repeat_percent` of them repeated. It is kept if it passes and its `log_ratio`,
    the mean over its n-grams, is at least `threshold`. A null or empty text has only zeros. Ids play no part.
    """
    scored = _with_log_ratio(_with_statistics(stash_columns(docs, "text")), log_ratios)
    words = F.col("n_words")
    base_failed = (words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * words
    )
    judged = scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= threshold),
        }
    )
    return restore_columns(
        judged, docs, [*STATISTICS, "base_failed", "kept", "log_ratio"]
    )


def _count_ngrams_by_bucket(
    texts: DataFrame, buckets: int
) -> tuple[list[int], list[int]]:
    """The n-grams per bucket in the texts that are not `trusted`, and in those that are."""
    tokens = with_columns_evaluated_once(
        texts, tokens=_extract_matches(_TOKEN_PATTERN)
    ).select("*", F.posexplode("tokens").alias("position", "token"))
    own_buckets = _ngram_buckets(
        F.col("token"), F.get("tokens", F.col("position") + 1), buckets
    )
    ngrams = tokens.select("trusted", F.explode(F.array(*own_buckets)).alias("bucket"))
    counts = {False: [0] * buckets, True: [0] * buckets}
    for is_trusted, bucket, count in (
        ngrams.groupBy("trusted", "bucket").count().collect()
    ):
        counts[is_trusted][bucket] = count
    return counts[False], counts[True]


def _compute_log_ratios(raw: Sequence[int], trusted: Sequence[int]) -> list[float]:
    buckets = len(raw)
    raw_total = sum(raw) + buckets
    trusted_total = sum(trusted) + buckets
    return [
        math.log(
            (trusted_count * raw_total / (raw_count + 1) + buckets) / trusted_total
        )
        for raw_count, trusted_count in zip(raw, trusted, strict=True)
    ]


def _with_log_ratio(work: DataFrame, log_ratios: Sequence[float]) -> DataFrame:
    # One text that Catalyst folds into a constant array is far cheaper to send than thousands of literals.
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in log_ratios)), ",").cast(
        "array<double>"
    )

    def token_ratio(token: Column, following: Column) -> Column:
        single, pair = _ngram_buckets(token, following, len(log_ratios))
        return table[single] + table[pair]

    ratios = F.zip_with("tokens", F.slice("tokens", 2, F.size("tokens")), token_ratio)
    mean = F.aggregate(
        ratios, F.lit(0.0), lambda total, ratio: total + ratio
    ) / F.greatest(F.size("tokens"), F.lit(1))
    return with_columns_evaluated_once(
        with_columns_evaluated_once(work, tokens=_extract_matches(_TOKEN_PATTERN)),
        log_ratio=mean / 2,
    )


def _with_statistics(work: DataFrame) -> DataFrame:
    lines = F.filter(
        F.split(text_or_empty("text"), "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    split = with_columns_evaluated_once(
        with_columns_evaluated_once(work, lines=lines),
        words=_extract_matches(_WORD_PATTERN),
    )
    counted = with_columns_evaluated_once(
        split,
        n_words=F.size("words"),
        word_chars=F.length(F.concat_ws("", "words")),
        n_symbols=F.regexp_count(text_or_empty("text"), F.lit(_SYMBOL_PATTERN)),
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")),
        windows=_sorted_windows(F.col("words")),
    )
    complete = with_columns_evaluated_once(
        counted, n_repeat_words=_count_words_in_repeated_windows(F.col("windows"))
    )
    return complete.withColumns(
        {name: F.col(name).cast("bigint") for name in STATISTICS}
    )


def _sorted_windows(words: Column) -> Column:
    """Every run of three words with its `start`, sorted so that equal runs are neighbours."""
    count = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    shifted = (
        F.slice(words, place + 1, count).alias(f"word_{place}")
        for place in range(_WINDOW_WORDS)
    )
    return F.sort_array(
        F.arrays_zip(
            *shifted, F.slice(F.sequence(F.lit(0), count), 1, count).alias("start")
        )
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def equals_next(index: Column) -> Column:
        same = F.lit(True)
        for place in reversed(range(_WINDOW_WORDS)):
            same &= (
                F.get(windows, index)[f"word_{place}"]
                == F.get(windows, index + 1)[f"word_{place}"]
            )
        return same

    def covered(index: Column) -> Column:
        return F.array(
            *(
                windows[index + twin]["start"] + place
                for twin in (0, 1)
                for place in range(_WINDOW_WORDS)
            )
        )

    repeated = F.filter(F.sequence(F.lit(0), F.size(windows)), equals_next)
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, covered))))


def _ngram_buckets(
    token: Column, following: Column, buckets: int
) -> tuple[Column, Column]:
    """The buckets of a token and of its pair with the next. The last token of a text is its own pair."""
    return F.pmod(F.hash(token), F.lit(buckets)), F.pmod(
        F.hash(token, following), F.lit(buckets)
    )


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all(text_or_empty("text"), F.lit(pattern), 0)
