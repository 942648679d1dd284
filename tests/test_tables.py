"""Tests for versioned table storage and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error

from firmscope.frames import create_literal_df
from firmscope.sources import files
from firmscope.sources.scratch import shared_root
from firmscope.sources.tables import KeyedTable, SplitTable, Table
from tests.support import assert_same_rows, write_landing_files

SCHEMA = "key string, version bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


def test_read_returns_latest_full_batch_and_subsequent_appends(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    table.append(rows(("b", 2)))

    assert_same_rows(table.read(), [("b", 2), ("b", 2)])
    assert_same_rows(table.read(version=2), [("b", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])
    assert [Path(path).name[:12] for path in table.superseded()] == ["000001-added"]


def test_failed_write_leaves_committed_data_unchanged(spark, table, rows):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(4).select(
        raise_error("made to fail").cast("string").alias("key")
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    table.append(rows(("b", 2)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert [Path(path).name[:11] for path in table.superseded()] == ["000002-full"]


def test_write_avoids_directory_listing_and_limits_version_probes(table, rows):
    write_landing_files(
        Path(table.versions_folder), {str(version): b"" for version in range(1, 1001)}
    )
    with (
        mock.patch.object(files, "glob", side_effect=AssertionError),
        mock.patch.object(files, "exists", wraps=files.exists) as exists_spy,
    ):
        table.replace(rows(("a", 1)))
        assert exists_spy.call_count <= 20
        assert table.version() == 1001
        assert_same_rows(table.read(), [("a", 1)])


def test_append_is_idempotent_per_label(table, rows):
    for label in ("first", "second", "first"):
        table.append(rows((label, 1)), label)
    assert_same_rows(table.read(), [("first", 1), ("second", 1)])
    with pytest.raises(ValueError):
        table.append(rows(), "../elsewhere")


def test_keyed_table_append_upserts_by_key(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key="key", recency=("version",))
    table.replace(
        rows(("a", None), ("a", None), ("b", None), ("b", None), (None, None))
    )
    table.append(rows(("a", 1), ("c", 1)))
    table.append(rows(("c", 2)))
    expected = [("a", 1), ("b", None), ("b", None), ("c", 2), (None, None)]

    assert_same_rows(table.read(), expected)
    table.compact()
    assert len(table.batches()) == 1
    assert_same_rows(table.read(), expected)


@pytest.fixture
def split(spark, tmp_path):
    key_options = {"key": "key", "recency": ("version",)}
    return SplitTable(spark, str(tmp_path), SCHEMA, **key_options, split_on="key = 'a'")


@pytest.mark.parametrize("keys", [["a", "a", "A", "", None, None], ["a"], [None], []])
def test_split_table_preserves_null_empty_and_duplicate_keys(spark, split, rows, keys):
    expected = [(key, None) for key in keys]
    original_conf = spark.conf.getAll
    split.replace(rows(*expected).drop("version"))
    assert split.read().columns == ["key", "version"]
    assert_same_rows(split.read(), expected)
    assert spark.conf.getAll == original_conf

    split.append(rows(("c", 1)))
    assert_same_rows(split.scan(split.batches()), [*expected, ("c", 1)])


def test_split_table_compacts_existing_unpartitioned_batches(spark, split, rows):
    Table(spark, split.folder).replace(rows(("a", None), ("b", None)).drop("version"))
    split.append(rows(("b", 1)))
    split.compact()
    assert_same_rows(split.read(), [("a", None), ("b", 1)])


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_directory_uses_shared_storage_on_cluster():
    conf = {"spark.sql.warehouse.dir": "hdfs:/tables"}
    assert shared_root(make_fake_cluster_session(conf)) == "hdfs:/tables/checkpoints"
    conf["spark.checkpoint.dir"] = "hdfs:/work"
    assert shared_root(make_fake_cluster_session(conf)) == "hdfs:/work"
