"""Test data builders and assertions that ignore row order."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderloom import sql
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.session import BROADCAST_BYTES, ROWS_PER_TASK
from tenderloom.sources.tables import ROWS_SCHEMA, SCHEMAS
from tenderloom.storage import scratch

# Force small datasets through the large-scale code paths: no broadcasts, many partitions, and hot keys everywhere.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    ROWS_PER_TASK: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# All parties, locations and tax numbers in the tests are fictitious.
VALID_FIELD_VALUES = {
    "tipocontrato": "Compra",
    "tipoprocedimento": "Concurso aberto",
    "objectocontrato": "Papel",
    "adjudicante": "9 - Town",
    "adjudicatarios": "71 - Ash",
    "datapublicacao": "2024-01-10",
    "datacelebracaocontrato": "2024-01-05",
    "precocontratual": "100",
    "cpv": "30000000-1 - Paper",
    "prazoexecucao": "30",
    "localexecucao": "Z, D1, M1",
    "fundamentacao": "Artigo 1",
    "procedimentocentralizado": "Não",
    "descracordoquadro": None,
}


def row(src_ord, idcontrato, **overrides):
    """Build an extract row from valid defaults, with `overrides` applied."""
    return (
        {
            "src_ord": src_ord,
            "received_at": datetime(2024, 1, 15),
            "idcontrato": idcontrato,
        }
        | VALID_FIELD_VALUES
        | overrides
    )


def fragment(src_ord, *values):
    """Build an extract row with `values` in the leading source columns and nulls in the rest."""
    return {
        **row(src_ord, None),
        **dict.fromkeys(SOURCE_COLUMNS),
        **dict(zip(SOURCE_COLUMNS, values)),
    }


def make_arrow_table(records, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    record_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(record_dicts, arrow_schema)


def frame(spark, records, schema=ROWS_SCHEMA):
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(output_dir, **tables):
    """Write every source table to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def load_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def to_sorted_tuples(rows):
    """Return the rows of a DataFrame or list as sorted tuples."""
    tuples = [
        tuple(record)
        for record in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        tuples,
        key=lambda record: [
            repr(value) for value in record if not isinstance(value, float)
        ],
    )


def _approx_if_float(cell):
    return pytest.approx(cell, rel=1e-9, abs=1e-9) if isinstance(cell, float) else cell


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def assert_matches_sql(actual, query, data_dir):
    """Assert that an Arrow table has the same columns, types and rows as the query's SQL run in DuckDB."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql.statement(query)).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [record.values() for record in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_tables(actual, expected):
    """Assert that every expected table exists in `actual` with the same rows."""
    assert {name: to_sorted_tuples(actual[name]) for name in expected} == {
        name: to_sorted_tuples(rows) for name, rows in expected.items()
    }


def fix_mojibake(text):
    """Repeatedly encode the text as Latin-1 and decode it as UTF-8 until that fails or has no effect."""
    try:
        decoded = text.encode("latin-1").decode()
    except UnicodeError:
        return text
    return text if decoded == text else fix_mojibake(decoded)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_bytes(df):
    """Yield the partition sizes in bytes for each shuffle. The DataFrame must already have been collected."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            yield list(node.mapStats().get().bytesByPartitionId())
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )


@contextmanager
def staged_tables():
    """Capture the intermediate tables written inside the block as a mapping of path to DataFrame."""
    staged_dfs = {}
    original_write_table = scratch.write_table

    def write_table_spy(table, path, partition_by=None):
        staged_dfs[Path(path)] = table
        return original_write_table(table, path, partition_by)

    with patch.object(scratch, "write_table", write_table_spy):
        yield staged_dfs


@contextmanager
def scanned_rows():
    """Capture the total row count of the input files for each table staged or stored inside the block."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in writer._df.inputFiles())
        )
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield row_counts


@contextmanager
def stopping_before_commit():
    """Inject a failure after the job writes its tables but before it commits them, and assert that it raises."""
    with patch(
        "tenderloom.storage.store.publish_text", side_effect=OSError("power cut")
    ):
        with pytest.raises(Exception, match="power cut"):
            yield
