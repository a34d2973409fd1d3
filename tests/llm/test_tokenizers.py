"""Token counts and SentencePiece encoding, against plain versions and the public tokenizer libraries."""

import os
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tenderloom.llm.batches import Texts, chunk_slices
from tenderloom.llm.piece_encoding import Decoder, Encoder, decode, encode
from tenderloom.llm.token_counts import (
    Trie,
    UnigramModel,
    count_tokens,
    compute_piece_costs,
)
from tenderloom.llm.vocabulary import DEFAULT_MODEL_NAME, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, collect_in_id_order, prose
from tests.support import frame

TEXTS = [
    *EDGE_CASE_TEXTS,
    "The quick brown fox isn't jumping over 12 lazy dogs.",
    "-" * 150,
    " " * 99,
    prose(1, 3000),
]
CHARACTERS = st.sampled_from("the and ▁é𝒳\n.") | st.characters(codec="utf-8")
SHORT_TEXTS = st.lists(
    st.text(CHARACTERS, max_size=90) | st.integers(0, 999).map(prose), max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    )


@pytest.fixture(scope="module")
def coders(vocabulary):
    return Encoder(vocabulary, dropout=0.3), Decoder(vocabulary)


def count_reference_tokens(text, cost_of):
    """Viterbi over the whole text, without pre-tokens or a trie."""
    text, unknown_cost = f" {text}" if text else "", max(cost_of.values()) + 10
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        known = [
            (start, cost_of.get(text[start:end]), 1)
            for start in range(max(0, end - 16), end)
        ]
        if text[end - 1] not in cost_of:
            known.append((end - 1, unknown_cost, len(text[end - 1].encode())))
        best.append(
            min(
                (best[start][0] + cost, best[start][1] + n)
                for start, cost, n in known
                if cost is not None
            )
        )
    return best[-1][1]


def make_small_vocabulary(scores):
    return Vocabulary(
        300,
        list(scores),
        np.arange(len(scores)) + 256,
        np.array(list(scores.values())),
        np.arange(256),
    )


def test_counts_equal_viterbi_over_whole_texts(spark, vocabulary):
    cost_of = dict(zip(vocabulary.pieces, compute_piece_costs(vocabulary).tolist()))
    expected = [count_reference_tokens(text, cost_of) for text in TEXTS]
    assert (
        collect_in_id_order(count_tokens(make_docs_df(spark, TEXTS)), "n_tokens")
        == expected
    )


def test_counts_equal_those_of_a_public_unigram_tokenizer(vocabulary):
    public = Unigram(
        list(zip(vocabulary.pieces, (-compute_piece_costs(vocabulary)).tolist())),
        None,
        False,
    )
    texts = [prose(seed).replace("\n", " ") for seed in range(20)]
    pre_tokens, tokens = UnigramModel(vocabulary).count(pa.array(texts))
    assert tokens.tolist() == [len(public.tokenize(f" {text}")) for text in texts]
    assert set(pre_tokens) == {80}


def test_the_likeliest_segmentation_counts_and_the_shortest_among_equals():
    model = UnigramModel(
        make_small_vocabulary({" ": -1.5, "a": -1.5, "b": -1.5, "ab": -9.5, "ba": -3.0})
    )
    assert model.count(pa.array(["ab", "ba", "é"]))[1].tolist() == [3, 2, 3]


def test_pieces_that_span_words_are_refused():
    with pytest.raises(ValueError, match="span words"):
        UnigramModel(make_small_vocabulary({"a": -0.5, "a b": -1.5}))


def test_a_shared_prefix_has_one_node():
    words = ["team", "to", "tea", "ten", "a"]
    trie = Trie.of(Texts.of(words))

    def spelled(node):
        return spelled(trie.parent[node]) + chr(trie.point[node]) if node else ""

    assert sorted(map(spelled, range(len(trie.parent)))) == [
        "",
        "a",
        "t",
        "te",
        "tea",
        "team",
        "ten",
        "to",
    ]
    assert [spelled(node) for node in trie.terminal] == words


def test_portions_cover_all_rows_and_cut_none():
    assert chunk_slices(pa.array(["aaaa", None, "b" * 30, "cc", "dd"]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_a_text_of_many_portions_is_counted_and_encoded_whole(spark):
    docs = make_docs_df(spark, ["the the", " ".join(["the"] * 600_000), "the"])
    assert collect_in_id_order(count_tokens(docs), "n_tokens") == [2, 600_000, 1]
    assert collect_in_id_order(encode(docs, dropout=0), "n_tokens", "lossless") == [
        (2, True),
        (600_000, True),
        (1, True),
    ]


def test_without_dropout_the_ids_are_the_librarys(spark, library):
    texts = [text for text in TEXTS if "▁" not in (text or "")]
    expected = library.encode([text or "" for text in texts])
    assert (
        collect_in_id_order(encode(make_docs_df(spark, texts), dropout=0), "token_ids")
        == expected
    )


def test_dropout_decodes_to_the_text_here_and_in_the_library(spark, library):
    rows = collect_in_id_order(
        decode(encode(make_docs_df(spark, TEXTS), dropout=0.4)),
        "token_ids",
        "decoded",
        "lossless",
    )
    assert [(library.decode(ids), *rest) for ids, *rest in rows] == [
        (text or "", text or "", True) for text in TEXTS
    ]


def test_segmentations_depend_on_seed_and_document_but_not_on_partitions(spark):
    docs = make_docs_df(spark, [prose(5)] * 6)
    first = collect_in_id_order(encode(docs.coalesce(1)), "token_ids")
    assert first == collect_in_id_order(encode(docs.repartition(4)), "token_ids")
    assert (
        len(
            {
                tuple(ids)
                for ids in first
                + collect_in_id_order(encode(docs, seed=1), "token_ids")
            }
        )
        == 12
    )


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_merges_are_skipped_at_the_given_rate(vocabulary, dropout):
    token_ids = Encoder(vocabulary, dropout).encode(
        pa.array([" ".join("a" * 20_000)]), np.array([7])
    )
    assert len(token_ids.flatten()) / 20_000 - 1 == pytest.approx(dropout, abs=0.01)


@settings(max_examples=60, deadline=None, database=None)
@given(texts=SHORT_TEXTS, key=st.integers(-(2**63), 2**63 - 1))
def test_both_kinds_of_agenda_agree_and_lose_nothing(coders, texts, key):
    (encoder, decoder), column, keys = (
        coders,
        pa.array([*texts, "the end"]),
        np.full(len(texts) + 1, key),
    )
    in_step = encoder.encode(column, keys)
    with patch.multiple(
        "tenderloom.llm.piece_encoding", _LONG_SEGMENT=0, _SLAB_POINTS=16
    ):
        assert encoder.encode(column, keys) == in_step
    assert decoder.decode(in_step).cast(pa.string()) == column


def test_ids_that_spell_nothing_are_passed_over(spark, library):
    hello = library.encode("hello")
    half_a_character = library.piece_to_id("<0xC3>")
    lists = [None, [], [1, *hello, None, -5, 10**6, 2], [half_a_character]]
    decoded = decode(
        frame(spark, list(enumerate(lists)), "n int, token_ids array<int>")
    )
    assert collect_in_id_order(decoded, "decoded") == ["", "", "hello", "\ufffd"]
