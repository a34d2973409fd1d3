"""Tests for the corpus pipeline, using a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tenderloom.llm.piece_encoding import decode
from tenderloom.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from tests.llm.corpus import prose, write_corpus_tables
from tests.support import frame

FOOTER = "All rights reserved by the publisher."
CLEAN_DOCS = {n: prose(n, 400) for n in range(150)}
INJECTED_DOCS = {
    200: "Too short.",
    201: prose(201, 400).replace(" ", " | "),
    202: f"{prose(202)}\n{FOOTER}",
    203: f"{FOOTER}\n{prose(203)}",
    204: CLEAN_DOCS[4].replace("\n", " "),
    205: f"{prose(205)} {prose(999, 20)}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, text, "ka", "web", len(text))
            for n, text in (CLEAN_DOCS | INJECTED_DOCS).items()
        ],
        labels=[(n, 1, 0) for n in range(120)],
        benchmark=[(1, prose(999, 20))],
    )


def test_pipeline_output_reflects_every_stage(spark, folder):
    result = decode(corpus_pipeline.run(spark, folder)).select("doc_id", "decoded")
    assert dict(result.collect()) == CLEAN_DOCS | {
        202: INJECTED_DOCS[202],
        203: prose(203),
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_tables(tmp_path)).isEmpty()


@pytest.mark.parametrize("position", range(len(corpus_pipeline.STAGES)))
def test_each_stage_handles_edge_case_rows(spark, folder, position):
    expected_ids = {0: [1, 1, 4, None], 2: [1, 2, 4]}.get(
        position, [1, 1, 2, 3, 4, None]
    )
    input_rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(1)),
        (2, None),
        (3, ""),
        (4, prose(4, 50_000)),
    ]
    docs = frame(
        spark, [(*row, None, None, None) for row in input_rows], SCHEMAS["documents"]
    )
    colliding_columns = dict.fromkeys(
        ["kept", "kept_text", "n_dropped", "group", "contaminated", "token_ids"],
        F.lit("mine"),
    )
    result = corpus_pipeline.STAGES[position][1](
        spark, docs.withColumns(colliding_columns), folder
    )
    rows = result.collect()
    assert sorted((row.doc_id for row in rows), key=str) == expected_ids
    assert position == 4 or tuple(result.columns) == DOCUMENT_COLUMNS
    assert position != 1 or [
        (row.text, row.n_chars) for row in rows if row.doc_id is None
    ] == [("", 0)]
