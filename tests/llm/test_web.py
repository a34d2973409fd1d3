"""Tests for WARC archives and URL filters. All pages and hosts are synthetic, and archive corruption is deliberate."""

import gzip
import random
import zlib
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderloom.llm import warc
from tenderloom.llm.link_graph import (
    build_domain_edges,
    extract_hyperlink_edges,
    propagate_trust,
)
from tenderloom.llm.queries import URL_RULES
from tenderloom.llm.tables import SCHEMAS
from tenderloom.llm.url_filter import compute_host_trust, judge_urls, match_url_rules
from tenderloom.llm.warc_records import format_record, parse_records, sha1_base32
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_in_id_order
from tests.support import assert_same_rows, frame

PAGES_SCHEMA = SCHEMAS["pages"]
SEEDS_SCHEMA = "host string, trust double, distrust double"


def round_trip_warc(spark, pages, output_dir, **options):
    pages_with_collisions = frame(spark, pages, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "digest", "capture"], F.lit(0))
    )
    warc.write_archives(
        warc.pages_to_captures(pages_with_collisions, datetime(2024, 5, 6, tzinfo=UTC)),
        str(output_dir),
        **options,
    )
    return warc.resolve_revisits(warc.read_archives(spark, str(output_dir)))


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "a" * (17 << 20),
        *["<p>copied</p>"] * 3,
    ]
    pages = [
        (n, f"http://a.test/{n} é\r\nWARC-Type: x", body)
        for n, body in enumerate(bodies)
    ]
    records = round_trip_warc(
        spark, pages[::-1], tmp_path / "out [1]", records_per_archive=2
    )
    revisit_targets = {
        1: 0,
        len(bodies) - 2: len(bodies) - 3,
        len(bodies) - 1: len(bodies) - 3,
    }
    escaped_url = "http://a.test/{}%20%C3%A9%0D%0AWARC-Type:%20x"
    assert collect_in_id_order(
        records, "payload", "record_type", "refers_to", "url"
    ) == [
        (
            (body or "").encode(),
            "revisit" if n in revisit_targets else "response",
            revisit_targets.get(n),
            escaped_url.format(n),
        )
        for n, body in enumerate(bodies)
    ]

    files = (tmp_path / "out [1]").glob("*.warc.gz")
    members = [
        member
        for file in files
        for member in iter_gzip_members(file.read_bytes())
        if member
    ]
    assert (
        len(members) == len(bodies)
        and sum(b"copied" in member for member in members) == 1
    )
    headers = {
        int(fields["page-id"]): fields
        for member in members
        for fields, _ in parse_records(member)
    }
    assert len({fields["warc-record-id"] for fields in headers.values()}) == len(bodies)
    assert headers[1]["warc-refers-to"] == headers[0]["warc-record-id"]
    assert headers[1]["warc-payload-digest"] == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert (
        headers[1]["warc-date"]
        == headers[1]["warc-refers-to-date"]
        == "2024-05-06T00:00:00Z"
    )


def test_round_trip_handles_small_payloads_duplicate_rows_and_null_ids(
    spark, tmp_path, as_if_huge
):
    pages = [
        (1, None, "abc"),
        (2, None, "abc"),
        (None, "u", "abcd"),
        (4, "v", "abcd"),
    ] + [(4, None, "abcd")] * 2
    records = round_trip_warc(spark, pages, tmp_path / "out", min_payload_bytes=4)
    assert_same_rows(
        records.select("page_id", "url", "refers_to", "payload_bytes"),
        [
            (1, "about:blank", None, 3),
            (2, "about:blank", None, 3),
            (None, "u", 4, 4),
            (4, "v", 4, 4),
        ]
        + [(4, "about:blank", None, 4)] * 2,
    )


def make_external_warc_record(
    record_type, url, day, payload, digest_payload=b"", refers_to=None
):
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:{url}>",
        "WARC-Date": f"2020-01-0{day}T00:00:00Z",
    }
    headers |= {
        "warc-target-uri": f"\r\n {url}",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(digest_payload)}",
    }
    headers["WARC-Refers-To"] = refers_to and f"<urn:{refers_to}>"
    return format_record(
        headers, b"HTTP/1.1 200 OK\r\nServer: " + url.encode() + b"\r\n\r\n" + payload
    )


def test_merges_archives_from_multiple_crawls(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    source.mkdir()
    request_record = make_external_warc_record("request", "asked", 2, b"")
    (source / "a.warc").write_bytes(
        request_record + make_external_warc_record("response", "late", 2, b"\xff")
    )
    revisits = make_external_warc_record(
        "revisit", "again", 3, b"", b"\xff"
    ) + make_external_warc_record("revisit", "lost", 3, b"", b"gone")
    (source / "b.warc.gz").write_bytes(
        gzip.compress(
            revisits + make_external_warc_record("response", "early", 1, b"\xff")
        )
    )

    assert [
        row.url
        for row in warc.deduplicate_archives(spark, str(source), target).collect()
    ] == ["lost"]
    assert_same_rows(
        warc.resolve_revisits(warc.read_archives(spark, target)).select(
            "url", "record_type", "payload", "http_head"
        ),
        [
            (url, record_type, b"\xff", b"HTTP/1.1 200 OK\r\nServer: " + url.encode())
            for url, record_type in (
                ("early", "response"),
                ("late", "revisit"),
                ("again", "revisit"),
            )
        ],
    )


@pytest.mark.parametrize("paths", ["configure", "as_if_huge"])
def test_revisit_falls_back_to_digest_when_record_id_is_unmatched(
    spark, tmp_path, request, paths
):
    request.getfixturevalue(paths)
    records = [
        make_external_warc_record("response", "one", 1, b"one"),
        make_external_warc_record("response", "two", 1, b"two"),
        make_external_warc_record(
            "revisit", "by_digest", 2, b"", b"one", refers_to="former"
        ),
        make_external_warc_record(
            "revisit", "id_comes_first", 2, b"", b"one", refers_to="two"
        ),
        make_external_warc_record(
            "revisit", "lost", 2, b"", b"gone", refers_to="former"
        ),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    revisits = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).filter(
        "record_type = 'revisit'"
    )
    assert_same_rows(
        revisits.select("url", "resolved", "payload"),
        [
            ("by_digest", True, b"one"),
            ("id_comes_first", True, b"two"),
            ("lost", False, None),
        ],
    )


def test_corrupt_archive_is_reported_and_aborts_deduplication(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        (make_external_warc_record("response", "u", 1, b"whole payload") * 2)[:-9]
    )
    assert [
        row.record_type for row in warc.read_archives(spark, str(tmp_path)).collect()
    ] == ["response", "unreadable"]
    with pytest.raises(Exception, match="Damaged archive.*cut.warc"):
        warc.deduplicate_archives(spark, str(tmp_path), str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize("length", [-1, 10**15, 10**30])
def test_invalid_content_length_is_reported_as_unreadable(spark, tmp_path, length):
    content = (
        make_external_warc_record("response", "u", 1, b"sound")
        + b"WARC/1.1\r\nContent-Length: %d\r\n\r\nabc" % length
    )
    (tmp_path / "long.warc.gz").write_bytes(gzip.compress(content))
    assert [
        row.record_type for row in warc.read_archives(spark, str(tmp_path)).collect()
    ] == ["response", "unreadable"]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?q=/en/1#f": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/": ("example.org", "", None, None),
        "http://borg/": ("borg", "/", None, None),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        "http://É.com:80/fr/": ("É.com:80", "/fr/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = frame(spark, [(n, url, None) for n, url in enumerate(cases)], PAGES_SCHEMA)
    assert collect_in_id_order(
        match_url_rules(pages, URL_RULES), "host", "path", "rule", "verdict"
    ) == list(cases.values())


def test_builds_edges_from_anchor_tags_and_parent_domains(spark):
    html = (
        """<A class=x HREF = 'HTTPS://me@One.test:8/p'> <a href=//two.test> <a href="/own"> <img src="//no.test">
        <a data-href="//no.test"> <a href="mailto:x@no.test">"""
        + "<a " * 50_000
    )
    pages = frame(
        spark, [("a.test:80", html), ("b.test", None)], "host string, html string"
    )
    assert_same_rows(
        extract_hyperlink_edges(pages), [("a.test", "one.test"), ("a.test", "two.test")]
    )
    hosts = frame(
        spark, zip(["x.y.site.test", "site.test", "10.0.0.1", "", None]), "host string"
    )
    parent_edges = [("x.y.site.test", "y.site.test"), ("y.site.test", "site.test")]
    assert_same_rows(
        build_domain_edges(hosts), parent_edges + [edge[::-1] for edge in parent_edges]
    )


def test_distrust_does_not_propagate_through_public_suffix(spark):
    verdicts = {
        "bad.co.uk": "block",
        "new.bad.co.uk": "block",
        "innocent.co.uk": "allow",
    }
    pages = frame(
        spark,
        [(n, f"http://{host}/", None) for n, host in enumerate(verdicts)],
        PAGES_SCHEMA,
    )
    host_trust = compute_host_trust(
        pages, {}, frame(spark, [("bad.co.uk", 0.0, 1.0)], SEEDS_SCHEMA), iterations=3
    )
    assert collect_in_id_order(judge_urls(pages, {}, host_trust), "verdict") == list(
        verdicts.values()
    )


@pytest.mark.parametrize("url", ["http://hot.test/", None])
def test_hot_url_does_not_cause_partition_skew(spark, as_if_huge, url):
    pages = frame(spark, [(n, url, None) for n in range(600)], PAGES_SCHEMA)
    result = judge_urls(pages, {}, frame(spark, [("hot.test", 0.0, 1.0)], SEEDS_SCHEMA))
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in result.select(
            F.spark_partition_id(), "verdict"
        ).collect()
    )
    assert partition_sizes.total() == 600 and max(partition_sizes.values()) < 200


@pytest.mark.parametrize("paths", ["configure", "as_if_huge"])
def test_trust_scores_match_matrix_power_iteration(spark, request, paths):
    request.getfixturevalue(paths)
    rng = random.Random(2)
    links = [(rng.randrange(30), rng.randrange(30)) for _ in range(70)] + [
        (0, n) for n in range(30)
    ] * 2
    adjacency = np.zeros((30, 30))
    seed_scores = np.zeros((2, 30))
    adjacency[tuple(zip(*links))], seed_scores[0, [0, 1]], seed_scores[1, 2] = (
        1,
        (1, 0.5),
        1,
    )
    np.fill_diagonal(adjacency, 0)

    def run_power_iteration(matrix, seed_vector):
        scores = seed_vector
        for _ in range(4):
            scores = (
                seed_vector
                + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        return scores

    edge_rows = [(str(a), str(b)) for a, b in links]
    edges = frame(
        spark, [*edge_rows, ("0", None), ("", "2")], "source string, target string"
    )
    seeds = frame(
        spark,
        [
            ("0", 1.0, None),
            ("1", 0.5, 0.0),
            ("1", 0.2, 0.0),
            ("2", 0.0, 1.0),
            (None, 1.0, 1.0),
        ],
        SEEDS_SCHEMA,
    )
    actual = np.zeros((2, 30))
    for host, *scores in propagate_trust(edges, seeds, iterations=4).collect():
        actual[:, int(host)] = scores
    assert actual == pytest.approx(
        np.array(
            [
                run_power_iteration(adjacency, seed_scores[0]),
                run_power_iteration(adjacency.T, seed_scores[1]),
            ]
        ),
        abs=1e-6,
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    sites = [
        ("good.test", "vouched.test", "allow"),
        ("bad.test", "victim.test", "block"),
        ("vouched.test", "bad.test", "allow"),
        ("farm.test", "bad.test", "block"),
        ("feeder.test", "farm.test", "block"),
        ("victim.test", "", "allow"),
        ("fresh.listed.test", "", "block"),
        ("unknown.test", "", "allow"),
    ]
    pages = frame(
        spark,
        [
            (n, f"http://{site[0]}/", f'<a href="//{site[1]}">')
            for n, site in enumerate(sites)
        ],
        PAGES_SCHEMA,
    )
    rules = {"good.test/": "allow", "bad.test/": "block"}
    host_trust = compute_host_trust(
        pages,
        rules,
        frame(spark, [("Listed.test", 0.0, 1.0)], SEEDS_SCHEMA),
        iterations=3,
    )
    assert collect_in_id_order(judge_urls(pages, rules, host_trust), "verdict") == [
        site[2] for site in sites
    ]
