"""Test the CLI commands end to end, chained as a user would run them."""

import pytest

from tenderloom import cli
from tenderloom.storage.store import Store
from tests.files import make_text_file
from tests.support import row, to_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv):
        args = cli.build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_ingests_validates_and_queries_extract_files(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "january.csv").write_bytes(
        make_text_file([row(1, "5"), row(2, "x")], "utf-8", ";") + b";" * 15
    )

    stdout = run(
        "load-extracts",
        tmp_path / "in",
        tmp_path / "loaded",
        "--separator",
        ";",
        "--encoding",
        "detect",
    )
    rows_path = dict(line.split("\t") for line in stdout.splitlines())["rows"]
    assert (
        "january.csv"
        in Store(spark, str(tmp_path / "loaded")).read("skipped").first().file_name
    )

    run("screen", rows_path, tmp_path / "screened")
    assert "bad_id" in run("scan", tmp_path / "screened", "quarantined")

    statement = "SELECT idcontrato FROM accepted WHERE procedimentocentralizado = :flag"
    run(
        "sql",
        tmp_path / "screened",
        statement,
        "--named",
        "flag=Não",
        "--output",
        tmp_path / "answer",
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [("5",)]

    run("stream-contracts", rows_path, tmp_path / "current")
    assert "Papel" in run(
        "sql",
        tmp_path / "current",
        "SELECT * FROM contracts WHERE idcontrato = ?",
        "--value",
        "5",
    )


def test_predefined_queries_accept_parameters(spark, run, odd_dir, tmp_path):
    assert "gestao do armazem sul" in run(
        "query", "search_contracts", odd_dir, "--set", "text=SUL"
    )
    run(
        "query",
        "preview_first_rows",
        odd_dir,
        "--set",
        "count=7",
        "--output",
        tmp_path / "first",
    )
    assert spark.read.parquet(str(tmp_path / "first")).count() == 7


@pytest.mark.parametrize(
    "words", [[], ["scan", "store"], ["query", "no_such_query", "folder"]]
)
def test_rejects_missing_or_invalid_arguments(words):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(words)
