"""Helpers for building test inputs and comparing results."""

import csv
import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from firmscope.frames import create_literal_df
from firmscope.sources.inputs import INPUT_SCHEMAS
from firmscope.sources.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing columns with nulls."""
    columns = map(str.split, INPUT_SCHEMAS[table_name].split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    return pa.Table.from_pylist(list(records), schema)


def create_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, records))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table as Parquet. Tables not provided are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def evaluate(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_literal_df(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in input_df.select(column_fn(input_df.value)).collect()]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates. Floats must match to 12 digits."""

    def sort_key(row: tuple) -> list:
        return [(value is None, 0 if value is None else value) for value in row]

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-12) if both_floats else a == b

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def zipped(*members: str, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive with one Latin-1 encoded member per string."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, text in enumerate(members):
            archive.writestr(f"PART{index}", text.encode("latin-1"))
    return buffer.getvalue()


def to_csv_text(records: Iterable[Iterable]) -> str:
    """Serialize records in the registry's CSV dialect, with every field quoted."""
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator="\n"
    ).writerows(records)
    return buffer.getvalue()


def build_zip_archive(table_name: str, records: Iterable[Mapping]) -> bytes:
    return zipped(to_csv_text(collect_rows(arrow_table(table_name, records))))


def write_landing_files(landing_dir: Path, files: Mapping[str, bytes]) -> str:
    """Write each file to its relative path under the landing directory."""
    for path, content in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)
    return str(landing_dir)


@contextmanager
def stop_before_writing(table_path: str) -> Iterator[None]:
    """Inject a mid-write failure for the table at `table_path` and assert that the block raises."""
    original_write = Table._write

    def patched_write(
        table: Table, df: DataFrame, kind: str, label: str | None
    ) -> None:
        if not table.folder.endswith(table_path):
            return original_write(table, df, kind, label)
        table.commit(write_partial_and_fail, kind, label)

    def write_partial_and_fail(staging_dir: str) -> None:
        write_landing_files(Path(staging_dir), {"part-00000.parquet": b"half a file"})
        raise RuntimeError("stopped for the test")

    with mock.patch.object(Table, "_write", patched_write):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
