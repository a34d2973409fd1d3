"""Line deduplication, near-duplicate and decontamination tests, against hand-computed and brute-force results."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderloom.llm import decontamination
from tenderloom.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tenderloom.llm.hamming_join import (
    grid_masks,
    popcount_embedding,
    find_spanning_edges,
)
from tenderloom.llm.line_dedup import dedup_lines
from tenderloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tenderloom.session import ROWS_PER_TASK
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_in_id_order,
    prose,
)
from tests.support import make_arrow_table, assert_same_rows, frame

ITEMS_SCHEMA = "item_id bigint, text string"
PASSAGES_SCHEMA = "item_id string, window_words int, passage string"


def test_shared_line_is_kept_only_in_first_document(spark):
    rows = [
        (
            7,
            "own line of seven\n\tALL rights reserved \r\nnine char\nall rights reserved\n",
        ),
        (3, "All rights reserved\nnine char\nAll rights reserved\nÉÉÉÉÉÉÉÉÉÉ"),
        (9, "éééééééééé\ntwice in one text\ntwice in one text"),
        (12, "ÉÉÉÉÉÉÉÉÉÉ"),
        (13, None),
    ]
    assert collect_in_id_order(
        dedup_lines(frame(spark, rows, DOCS_SCHEMA)),
        "kept_text",
        "n_lines",
        "n_dropped",
    ) == [
        (rows[1][1], 4, 0),
        ("own line of seven\nnine char\n", 5, 2),
        (rows[2][1], 3, 0),
        ("", 1, 1),
        ("", 1, 0),
    ]


def test_rows_with_same_id_count_as_one_document_and_null_ids_sort_last(
    spark, as_if_huge
):
    rows = (
        [(1, "only in number one")] * 2
        + [(n, "in three documents\nok") for n in (None, 2, 3, 3)]
        + [(3, "a\nb")]
    )
    docs = frame(spark, rows, DOCS_SCHEMA)
    expected = [*rows[:2], (None, "ok"), rows[3], (3, "ok"), (3, "ok"), rows[6]]
    assert_same_rows(
        dedup_lines(docs, min_documents=3).select("doc_id", "kept_text"), expected
    )
    assert dedup_lines(docs, min_documents=4).filter("n_dropped > 0").isEmpty()
    assert dedup_lines(docs, keep_first=False).filter("n_dropped > 0").count() == 4


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(n_nodes, edges):
    """Return the smallest node id in each node's connected component."""
    component_ids = list(range(n_nodes))
    for a, b in edges:
        if component_ids[a] != component_ids[b]:
            new_root, old_root = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                new_root if root == old_root else root for root in component_ids
            ]
    return component_ids


def compute_reference_clusters(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return find_connected_components(
        len(values),
        np.argwhere(
            np.bitwise_count(values[:, None] ^ values) <= max_distance
        ).tolist(),
    )


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    near_duplicates = [
        f"{prose(seed, 400)} {prose(n_extra, n_extra)}"
        for seed in range(4)
        for n_extra in range(0, 60, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "a b c d e",
        *near_duplicates,
        *[prose(8)] * 20,
        "on and on " * 30_000,
    ]
    fingerprints = [compute_reference_simhash(text) for text in texts]
    groups = compute_reference_clusters(fingerprints, 4)
    actual = collect_in_id_order(
        find_near_duplicate_groups(make_docs_df(spark, texts)),
        "fingerprint",
        "component_id",
        "group_size",
    )
    expected = list(zip(fingerprints, groups, map(groups.count, groups)))
    assert [(fingerprint % 2**64, *rest) for fingerprint, *rest in actual] == expected
    assert len(set(groups)) < len(set(fingerprints)) - 20


@pytest.mark.parametrize(
    ("assumed_count", "max_distance", "segment_bits", "block_rows"),
    [
        (1, 4, 2, 512),
        (10**9, 4, 2, 512),
        (1, 4, 2, 20),
        (10**6, 3, 8, 60),
        (1, 7, 4, 512),
        (1, 0, 2, 512),
    ],
)
def test_spanning_edges_preserve_components_across_grids_and_tilings(
    spark, configure, assumed_count, max_distance, segment_bits, block_rows
):
    configure({ROWS_PER_TASK: str(block_rows)})
    rng = random.Random(1)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    base_values = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [flip_bits(base_values[0], rng.randint(1, 6)) for _ in range(200)]
    values = sorted(
        {
            *base_values,
            *dense_cluster,
            *(
                flip_bits(value, max_distance + n % 2)
                for n, value in enumerate(base_values)
            ),
        }
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(spark, zip(signed_values), "fingerprint bigint")
    edges = find_spanning_edges(
        fingerprints_df, assumed_count, max_distance, segment_bits
    ).collect()
    indexed_edges = [(signed_values.index(a), signed_values.index(b)) for a, b in edges]
    assert find_connected_components(
        len(values), indexed_edges
    ) == compute_reference_clusters(values, max_distance)
    assert len(edges) <= 8 * len(values)


def test_embedding_encodes_popcount_of_each_segment(spark):
    embedding = (
        spark.range(1)
        .select(popcount_embedding(F.lit(0x80F0_0000_FF00_5A04 - 2**64), 8))
        .first()[0]
    )
    assert embedding == 0x010F_0000_FF00_0F01
    assert len(grid_masks(100, 4, 2)[0]) == 5 < len(grid_masks(10**7, 4, 2)[0])


@pytest.mark.parametrize("paths", ["configure", "as_if_huge"])
def test_drop_near_duplicates_keeps_one_row_per_group(spark, request, paths):
    request.getfixturevalue(paths)
    expected = [
        (1, prose(1), "a"),
        (2, prose(2), "a"),
        (None, prose(3), "a"),
        (5, prose(4), "a"),
        (6, None, "a"),
    ]
    duplicates = [
        (5, prose(1), "a"),
        (None, prose(1), "a"),
        expected[1],
        (2, prose(2), "b"),
        expected[2],
        (7, " ", "a"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            frame(spark, duplicates + expected, f"{DOCS_SCHEMA}, group string")
        ),
        expected,
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_words_in_matching_windows_are_flagged_and_removed(spark):
    items = [
        (10, make_numbered_words(0, 14)),
        (9, make_numbered_words(4, 14)),
        (3, "Só, três!"),
        (None, "lone"),
        (5, "--"),
    ]
    texts = [
        f"Intro: {make_numbered_words(2, 14).upper().replace(' ', '_')}. Outro só três",
        f"{make_numbered_words(0, 9)} gap w9",
        make_numbered_words(0, 5),
        make_numbered_words(5, 10),
        "SÓ três lone",
        None,
    ]
    docs = make_docs_df(spark, texts).coalesce(1)
    benchmark = frame(spark, items, ITEMS_SCHEMA)
    decontaminated = cut_contaminated_spans(docs, benchmark)
    assert collect_in_id_order(
        decontaminated, "n_words", "n_hit", "hit_spans", "item_ids", "clean_text"
    ) == [
        (16, 14, [(1, 13), (14, 16)], ["10", "3", "9"], "Intro: \n. Outro \n"),
        (11, 0, [], [], texts[1]),
        (5, 0, [], [], texts[2]),
        (5, 0, [], [], texts[3]),
        (3, 1, [(2, 3)], [], "SÓ três \n"),
        (0, 0, [], [], None),
    ]
    assert_same_rows(
        drop_contaminated(docs, benchmark), [(n, texts[n]) for n in (1, 2, 3, 5)]
    )


def test_benchmark_over_broadcast_limit_returns_same_hits(spark):
    benchmark = frame(
        spark, [(1, make_numbered_words(0, 3500)), (2, "w5000 w5001")], ITEMS_SCHEMA
    )
    passage_boundary_texts = [
        make_numbered_words(995, 1005),
        make_numbered_words(1999, 2009),
    ]
    docs = make_docs_df(
        spark,
        [
            "x " * 5 + make_numbered_words(0, 5003),
            *passage_boundary_texts,
            make_numbered_words(3491, 3600),
        ],
    )
    for limit in (1 << 30, 60_000):
        assert collect_in_id_order(
            find_contamination(docs, benchmark, max_index_bytes=limit),
            "hit_spans",
            "item_ids",
        ) == [
            ([(5, 3505), (5005, 5007)], ["1", "2"]),
            ([(0, 10)], ["1"]),
            ([(0, 10)], ["1"]),
            ([], []),
        ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "xxh3_64_intdigest", len)
    index = decontamination.WindowIndex(
        make_arrow_table([("7", 2, "aa bb"), ("8", 2, "ee ff")], PASSAGES_SCHEMA)
    )
    matches = index.occurrences([b"cc", b"aa", b"bb", b"dd"], np.array([0, 4]))
    assert [(*location, index.items_with({entry})) for *location, entry in matches] == [
        (0, 1, 3, {"7"})
    ]


def test_duplicate_benchmark_windows_are_verified_once():
    index = decontamination.WindowIndex(
        make_arrow_table(
            [(str(n), 10, "0 " * 100) for n in range(300)], PASSAGES_SCHEMA
        )
    )
    assert list(index.occurrences([b"0"] * 50, np.array([0, 50]))) == [
        (0, n, n + 10, 0) for n in range(41)
    ]
    assert index.items_with({0}) == {str(n) for n in range(300)}


def test_all_items_that_share_a_prompt_are_listed(spark):
    items = [(n, f"{make_numbered_words(0, 12)} question{n}") for n in range(2000)] + [
        (-1, "0 " * 3000)
    ]
    docs = make_docs_df(
        spark,
        [
            make_numbered_words(0, 12),
            f"{make_numbered_words(3, 12)} question7",
            "0 " * 100_000,
        ],
    )
    assert collect_in_id_order(
        find_contamination(docs, frame(spark, items, ITEMS_SCHEMA)), "n_hit", "item_ids"
    ) == [
        (12, sorted(map(str, range(2000)))),
        (10, ["7"]),
        (100_000, ["-1"]),
    ]
