"""Tests for column expressions on fixed and random text. All malformed and mojibake inputs are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderloom.functions import encoding, text, values
from tests.support import frame, fix_mojibake


def evaluate_column_function(spark, function, inputs, data_type="string"):
    input_df = frame(spark, [(value,) for value in inputs], f"cell {data_type}")
    return [result for (result,) in input_df.select(function(F.col("cell"))).collect()]


CASES = {
    text.code_of: {
        "9 - Town - North": "9",
        "Clinic": "Clinic",
        " - x": "",
        "9 -": "9 -",
        "": "",
        None: None,
    },
    text.name_of: {
        "9 - Town - North": "Town - North",
        "😀 - é": "é",
        "9 - ": "",
        "Clinic": None,
        None: None,
    },
    text.list_items: {
        "a | b |  | ": ["a", "b", "", ""],
        "a|b": ["a|b"],
        "": [""],
        None: None,
    },
    text.listed_codes: {
        "2 - x | 1 | 2 - y |  - z | ": ["2", "1"],
        "1 - | 2": ["1 -", "2"],
        "": [],
        None: [],
    },
    text.fold: {"AÇÃO Única": "acao unica", "Ñ è": "ñ è"},
    text.words: {"Gestão, gestao; n.º 12": ["gestao", "n", "12"], "...": []},
    text.trigrams: {"aaaa": ["aaa"], "a\n😀b": ["a\n😀", "\n😀b"], "ab": []},
    values.is_contract_id: {
        "12": True,
        "012": False,
        "0": False,
        "12\n": False,
        "١٢": False,
        "": False,
        None: False,
    },
    values.as_date: {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
    | dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-9",
            "2024-02",
            "0000-01-01",
            "2024-02-09 ",
            "2024-02-09T00:00",
            None,
        ]
    ),
    values.as_price: {
        "12,5": Decimal("12.5"),
        "-0.05": Decimal("-0.05"),
        "9" * 16: Decimal("9" * 16),
    }
    | dict.fromkeys(["9" * 17, "1.234", "1e3", ".5", "5.", " 5", "5 €", None]),
    values.as_whole_number: {"30.00": 30, "-1": -1, "9" * 18: 10**18 - 1}
    | dict.fromkeys(["30.5", "9" * 19, "", None]),
    values.as_flag: {"Sim": True, "Não": False, "sim": None, "Nao": None, None: None},
    values.division_of: {
        "03000000-1 - Grain": "03",
        "45": "45",
        "4": None,
        "x5": None,
        None: None,
    },
    encoding.ungarble: {"pÃ£o": "pão", "pÃ\x83Â£o": "pão"}
    | {value: value for value in ["pão", "SÃO", "€ 5", "", None]},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_mojibake_repair_matches_reference_implementation(spark):
    rng = random.Random(1)
    boundary_bytes = "a\x00\x80\x9f\xa0\xbf\xc0\xc2\xc3\xe0\xed\xf0\xf4\xf5"
    samples = ["".join(rng.choices(boundary_bytes, k=4)) for _ in range(3000)]
    for sample in ["é", "a€b", "😀", "\ud7ff", "é" * 5000]:
        for _ in range(6):
            sample = sample.encode().decode("latin-1")
            samples.append(sample)
    assert evaluate_column_function(spark, encoding.ungarble, samples) == [
        fix_mojibake(sample) for sample in samples
    ]


def test_contains_all_words_matches_subset_check(spark):
    rng = random.Random(2)
    samples = [
        "".join(rng.choices(["AÇÃO", "acao", "é", "2", " ", " ", "-", "ñ"], k=6))
        for _ in range(500)
    ]
    expected = [
        {"acao", "e"} <= set(tokens)
        for tokens in evaluate_column_function(spark, text.words, samples)
    ]
    assert any(expected)
    assert (
        evaluate_column_function(
            spark, lambda column: text.contains_all_words(column, "Ação, (É)"), samples
        )
        == expected
    )


def test_detects_narrowest_valid_charset(spark):
    contents = [
        b"",
        b"plain",
        "pão".encode(),
        "pão".encode("latin-1"),
        "pã".encode()[:-1],
    ]
    assert evaluate_column_function(spark, encoding.charset_of, contents, "binary") == [
        "ascii",
        "ascii",
        "utf-8",
        "latin-1",
        "latin-1",
    ]
