"""Contract tests: every operator must handle null ids, duplicate rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenderloom.llm.decontamination import cut_contaminated_spans
from tenderloom.llm.language import identify_languages, train_languages
from tenderloom.llm.line_dedup import dedup_lines
from tenderloom.llm.piece_encoding import encode
from tenderloom.llm.quality import fit_log_ratios, judge_quality
from tenderloom.llm.simhash import with_fingerprints
from tenderloom.llm.token_counts import count_tokens
from tenderloom.llm.toxicity import score_toxicity, train_toxicity
from tenderloom.llm.url_filter import compute_host_trust, judge_urls
from tests.llm.corpus import prose
from tests.support import frame

INTERNAL_COLUMN_NAMES = [
    "carried",
    "_0",
    "words",
    "lines",
    "tokens",
    "text_hash",
    "dropped",
    "node",
    "count",
    "a.b c`",
]
OUTPUT_COLUMN_NAMES = [
    "n_tokens",
    "Score",
    "kept",
    "n_words",
    "n_lines",
    "fingerprint",
    "host",
    "hit_spans",
]
ROWS = [
    (1, prose(1)),
    (1, prose(1)),
    (1, prose(2)),
    (None, prose(1)),
    (None, None),
    (2, ""),
    (3, prose(3)),
]
URL_RULES = {"org/": "block"}

OPERATORS = {
    "count_tokens": count_tokens,
    "score_toxicity": lambda df: score_toxicity(df, train_toxicity(df, df)),
    "judge_quality": lambda df: judge_quality(df, fit_log_ratios(df, df)),
    "cut_contaminated_spans": lambda df: cut_contaminated_spans(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "identify_languages": lambda df: identify_languages(df, train_languages(df)),
    "dedup_lines": dedup_lines,
    "with_fingerprints": with_fingerprints,
    "encode": encode,
    "judge_urls": lambda df: judge_urls(
        df, URL_RULES, compute_host_trust(df, URL_RULES, iterations=1)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name):
    input_df = frame(spark, ROWS, "doc_id bigint, text string").select(
        "*",
        F.when(F.col("doc_id") > 0, "aa").alias("lang"),
        F.concat(F.lit("http://a.b.org/"), "doc_id").alias("url"),
        F.col("text").alias("html"),
        (F.col("doc_id") % 2).alias("toxic"),
        *(
            F.lit("mine").alias(column)
            for column in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        ),
    )
    result = OPERATORS[name](input_df)
    output_rows = [row.asDict() for row in result.collect()]
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert Counter((row["doc_id"], row["text"]) for row in output_rows) == Counter(ROWS)
    assert {row[column] for row in output_rows for column in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }
    first, second = (
        row for row in output_rows if (row["doc_id"], row["text"]) == ROWS[0]
    )
    assert first == second
