"""Test every corpus query in four scenarios for one row per input row, a scalable plan and parity with its SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import product

import duckdb
import pytest

from tenderloom import sql
from tenderloom.catalog import get_area_queries
from tenderloom.llm.tables import SCHEMAS
from tests.llm.corpus import write_corpus_tables, write_edge_case_corpus
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    load_table,
    get_physical_plan,
)

QUERIES = get_area_queries("llm")
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Window",
)
NATIVE_ONLY_QUERIES = ("quality_verdicts", "url_verdicts", "shared_line_removal")


@pytest.fixture(scope="module")
def results(request, spark, data_dir, tmp_path_factory):
    """Yield a function mapping (kind, name) to (data directory, plan, rows). Selected queries run concurrently."""
    edge_case_dir = write_edge_case_corpus(tmp_path_factory.mktemp("odd"))
    large_scale_session = spark.newSession()
    for setting in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(*setting)
    empty_dir = write_corpus_tables(tmp_path_factory.mktemp("empty"))
    scenarios = {
        "odd_as_if_huge": (large_scale_session, edge_case_dir),
        "generated": (spark, data_dir),
        "odd": (spark, edge_case_dir),
        "empty": (spark, empty_dir),
    }

    def run_query(name, session, corpus_dir):
        result = QUERIES[name](session, corpus_dir)
        return corpus_dir, get_physical_plan(result), result.toArrow()

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_queries = {
        test.callspec.params.get("name")
        for test in module_tests
        if hasattr(test, "callspec")
    }
    with ThreadPoolExecutor(6) as pool:
        submit_query = cache(
            lambda kind, name: pool.submit(run_query, name, *scenarios[kind])
        )
        for kind, name in product(scenarios, reversed(QUERIES)):
            if name in selected_queries:
                submit_query(kind, name)
        yield lambda kind, name: submit_query(kind, name).result()
        pool.shutdown(cancel_futures=True)


def join_results_with_table(results, name, table):
    """Inner join the query's results on generated data with `table` on `doc_id`."""
    corpus_dir, _, result = results("generated", name)
    rows_by_id = {row["doc_id"]: row for row in load_table(corpus_dir, table)}
    return [
        rows_by_id[row["doc_id"]] | row
        for row in result.to_pylist()
        if row["doc_id"] in rows_by_id
    ]


@pytest.mark.parametrize("kind", ["generated", "odd", "odd_as_if_huge", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_slow_operators_preserves_rows_and_matches_sql(
    results, kind, name
):
    corpus_dir, plan, result = results(kind, name)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    key = result.schema.names[0]
    input_rows = load_table(corpus_dir, "pages" if key == "page_id" else "documents")
    assert sorted(result[key].to_pylist()) == sorted(row[key] for row in input_rows)
    if sql.has_statement(QUERIES[name]):
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
            expected = conn.sql(sql.statement(QUERIES[name])).to_arrow_table()
        assert (result.schema.names, result.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        assert_same_rows(
            *(
                [row.values() for row in table.to_pylist()]
                for table in (result, expected)
            )
        )


@pytest.mark.parametrize("name", QUERIES)
def test_large_scale_code_paths_return_same_rows(results, name):
    small, large = (results(kind, name)[2] for kind in ("odd", "odd_as_if_huge"))
    assert (
        small.sort_by(small.schema.names[0]).to_pylist()
        == large.sort_by(large.schema.names[0]).to_pylist()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_passthrough_columns_are_pruned_from_scans(results, name):
    scanned_columns = " ".join(
        re.findall(r"FileScan parquet \[(.*?)\]", results("generated", name)[1])
    )
    assert not re.search("source|n_chars|html", scanned_columns)


@pytest.mark.parametrize("name", NATIVE_ONLY_QUERIES)
def test_native_queries_run_no_python_on_executors(results, name):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", results("generated", name)[1]
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(results):
    rows = [
        row
        for row in join_results_with_table(results, "toxicity_scores", "labels")
        if row["held_out"]
    ]
    toxic_preds, clean_preds = (
        [row["predicted"] for row in rows if row["toxic"] == label] for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.8 * len(toxic_preds) > 0 and sum(
        clean_preds
    ) <= 0.03 * len(clean_preds)


def test_language_accuracy_on_held_out_set(results):
    rows = [
        row
        for row in join_results_with_table(results, "document_languages", "documents")
        if row["held_out"]
    ]
    assert sum(row["lang_pred"] == row["lang"] for row in rows) >= 0.98 * len(rows) > 0


def test_likelihood_ratio_separates_low_and_high_quality_documents(results):
    rows = [
        row
        for row in join_results_with_table(results, "quality_verdicts", "labels")
        if not row["base_failed"]
    ]
    assert {(row["quality"], row["kept"]) for row in rows} == {(1, True), (0, False)}


@pytest.mark.parametrize("kind", ["generated", "odd"])
def test_every_encoding_is_lossless(results, kind):
    assert set(results(kind, "piece_encodings")[2]["lossless"].to_pylist()) == {True}
