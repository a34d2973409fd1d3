"""Tests for the toxicity, language and quality classifiers. The corpora and their insults are synthetic test data."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderloom.llm.batches import lengths_to_offsets
from tenderloom.llm.language import viterbi_decode, identify_languages, train_languages
from tenderloom.llm.quality import (
    STATISTICS,
    fit_log_ratios,
    fit_on_labels,
    judge_quality,
)
from tenderloom.llm.queries import document_languages, toxicity_scores
from tenderloom.llm.toxicity import (
    sample_training_examples,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_in_id_order,
    prose,
    write_corpus_tables,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("blockhead", "nincompoop")
SYLLABLES = {
    "ka": ("ka", "lo", "mi", "ren", "tu", "sa"),
    "sz": ("szy", "wch", "bri", "ügg", "eff", "sa"),
    "ru": ("да", "ло", "ми", "жен", "ту", "ща"),
}


def make_labelled_texts(count):
    """Return (text, label) pairs in which every third text is toxic and contains an insult twice."""
    return [
        (f"{prose(n, 40)} {f'{INSULTS[n % 2]} ' * 2 * (n % 3 == 0)}", int(n % 3 == 0))
        for n in range(count)
    ]


def test_subword_features_flag_unseen_misspellings_as_toxic(spark):
    texts, labels = zip(*make_labelled_texts(120))
    model = train_toxicity(
        make_docs_df(spark, texts), frame(spark, list(enumerate(labels)), LABELS_SCHEMA)
    )
    test_texts = [
        f"{prose(500, 25)} {word} {word}"
        for word in ("BLOCKHEADS", "bl0ckhead", "nincompooop", "kalomi")
    ]
    scored = collect_in_id_order(
        score_toxicity(make_docs_df(spark, [*test_texts, None, "", "?!"]), model),
        "predicted",
        "score",
    )
    assert [predicted for predicted, _ in scored] == [1, 1, 1, 0, 0, 0, 0]
    assert 0 < scored[-1][1] == scored[-2][1] == scored[-3][1]
    assert model.vectors.shape == (len(model.buckets), 16) and model.vectors.any()


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [([], 0), ([(0, 0), (1, None), (None, 1)], 0), ([(0, 1), (1, 1)], 1)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, predicted):
    docs = make_docs_df(spark, ["one", "two", None])
    scored = score_toxicity(
        docs, train_toxicity(docs, frame(spark, labels, LABELS_SCHEMA))
    )
    assert [
        row[0] for row in set(collect_in_id_order(scored, "predicted", "score"))
    ] == [predicted]


def test_training_sample_is_deduplicated_and_respects_row_and_size_limits(spark):
    docs = make_docs_df(spark, [f"text {n % 50:05}" for n in range(100)])
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    sizes = [
        len(sample_training_examples(docs, labels, max_rows, max_size))
        for max_rows, max_size in ((100, 10_000), (1, 10_000), (100, 75))
    ]
    assert sizes == [50, 1, 7]


def test_held_out_labels_do_not_leak_into_results(spark, tmp_path_factory):
    held_out_ids = set(
        collect_in_id_order(spark.range(60).filter("crc32(string(id)) % 5 = 0"), "id")
    )

    def run_queries(flip):
        is_flipped = [flip and n in held_out_ids for n in range(60)]
        corpus_dir = write_corpus_tables(
            tmp_path_factory.mktemp("corpus"),
            documents=[
                (n, text, "zz" if is_flipped[n] else "ka", "", 0)
                for n, (text, _) in enumerate(make_labelled_texts(60))
            ],
            labels=[
                (n, 1, toxic ^ is_flipped[n])
                for n, (_, toxic) in enumerate(make_labelled_texts(60))
            ],
        )
        return [
            sorted(query(spark, corpus_dir).collect())
            for query in (toxicity_scores, document_languages)
        ]

    baseline = run_queries(flip=False)
    assert baseline == run_queries(flip=True)
    assert all(
        {row.doc_id for row in rows if row.held_out} == held_out_ids
        for rows in baseline
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (lang, prose(seed, 100, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    invalid_rows = [(None, "unlabelled"), ("no", "123"), ("ka", None)]
    return train_languages(
        frame(spark, rows + invalid_rows, "lang string, text string")
    )


def test_labels_language_spans_in_multilingual_text(spark, languages):
    word_counts = (("ka", 60), ("sz", 20), ("ru", 1), ("ka", 20))
    parts = [
        (lang, prose(77, n_words, SYLLABLES[lang])[:-1])
        for lang, n_words in word_counts
    ]
    text = "𝟙 " + " -- ".join(part for _, part in parts)
    *_, lang_pred, score, spans = identify_languages(
        make_docs_df(spark, [text]), languages
    ).first()
    assert [(span.lang, text[span.start : span.end]) for span in spans] == parts
    letter_langs = [
        lang for lang, part in parts for character in part if character.isalpha()
    ]
    assert (lang_pred, score) == (
        "ka",
        pytest.approx(letter_langs.count("ka") / len(letter_langs)),
    )


def test_single_foreign_word_or_unknown_script_does_not_start_new_span(
    spark, languages
):
    context = prose(3, 20, SYLLABLES["sz"])
    docs = make_docs_df(
        spark, [f"{context} kalomiren {context}", f"{context} γράμμα {context}"]
    )
    assert collect_in_id_order(
        identify_languages(docs, languages), "lang_pred", F.size("spans")
    ) == [("sz", 1), ("sz", 1)]


def test_only_texts_without_letters_are_undetermined(spark, languages):
    texts = [*EDGE_CASE_TEXTS, "\u0301 12", "γ"]
    assert languages.languages == ["ka", "ru", "sz"]
    for row in identify_languages(make_docs_df(spark, texts), languages).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_viterbi_matches_brute_force_search():
    offsets = lengths_to_offsets([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3)) * 2
    decoded = viterbi_decode(scores, offsets, 1.5)
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        path_scores = scores[np.arange(start, end), paths].sum(axis=1) - 1.5 * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert decoded[start:end].tolist() == paths[path_scores.argmax()].tolist()


def compute_reference_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    base_stats = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *base_stats,
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_statistics_match_reference_implementation(spark):
    unique_words = " ".join(f"w{n}" for n in range(30))
    repetition_cases = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c A b c",
        "ab c d a bc d",
    ]
    repetition_cases += ["x\nx\n\n\n \n \nx \nx", "a b\na b\na"]
    boundary_cases = [f"{unique_words} {'z ' * count}" for count in (19, 20, 30, 31)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetition_cases,
        *boundary_cases,
        *(prose(n, 200, "ab") for n in range(5)),
        prose(9, 100_000),
    ]
    scored = judge_quality(make_docs_df(spark, texts), [0.0])
    assert collect_in_id_order(scored, *STATISTICS, "base_failed") == [
        compute_reference_statistics(text or "") for text in texts
    ]


def test_quality_score_is_mean_log_ratio_of_trusted_and_raw_multinomials(spark):
    texts = [prose(seed, 60) for seed in range(8)] + [
        prose(8, 60).replace(" ", " | "),
        None,
    ]
    tokens = [re.findall(r"\w+|[.|]", text or "") for text in texts]
    bigrams = [
        (n, *pair)
        for n, doc_tokens in enumerate(tokens)
        for pair in itertools.zip_longest(doc_tokens, doc_tokens[1:])
    ]
    bigrams_df = frame(spark, bigrams, "n int, a string, b string")
    hashed_df = bigrams_df.selectExpr("n", "pmod(hash(a), 97)", "pmod(hash(a, b), 97)")
    ngrams = [(n, bucket) for n, *buckets in hashed_df.collect() for bucket in buckets]
    raw_counts = Counter(bucket for _, bucket in ngrams)
    trusted_counts = Counter(bucket for n, bucket in ngrams if n < 6)

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + 97)
        return math.log(
            (trusted_counts[bucket] + 97 * raw_prob)
            / (trusted_counts.total() + 97)
            / raw_prob
        )

    docs = make_docs_df(spark, texts)
    scored = judge_quality(
        docs,
        fit_log_ratios(docs, docs.filter("doc_id < 6"), buckets=97),
        threshold=-0.15,
    )
    scores, kept_flags = zip(*collect_in_id_order(scored, "log_ratio", "kept"))
    expected = [
        np.mean([log_ratio(bucket) for doc_id, bucket in ngrams if doc_id == n] or 0)
        for n in range(10)
    ]
    assert scores == pytest.approx(expected, abs=1e-4)
    assert kept_flags == (True,) * 8 + (False, False)


@pytest.mark.parametrize("paths", ["configure", "as_if_huge"])
def test_labelled_documents_count_once_as_trusted_and_once_as_raw(
    spark, request, paths
):
    request.getfixturevalue(paths)
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(2)),
        (3, prose(3)),
        (4, prose(4)),
        (5, None),
        (None, prose(6)),
    ]
    docs = frame(spark, rows, DOCS_SCHEMA).withColumns(
        {"quality": F.lit(1), "trusted": F.lit(True)}
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (4, None),
        (5, 1),
        (None, 1),
        (9, 1),
    ]
    log_ratios = fit_on_labels(
        docs, frame(spark, labels, "doc_id bigint, quality int"), buckets=97
    )
    assert any(log_ratios) and log_ratios == fit_log_ratios(
        docs, docs.filter("doc_id IN (1, 2, 5)"), buckets=97
    )


def test_log_ratios_are_zero_without_trusted_documents(spark):
    docs = make_docs_df(spark, [prose(1), prose(2)])
    assert set(fit_log_ratios(docs, docs.limit(0), buckets=50)) == {0.0}
