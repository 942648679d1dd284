"""Scratch space on shared storage, where intermediate results survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from firmscope.frames import MAX_BROADCAST_KEYS, broadcast_if_small
from firmscope.sources import files

# Materializes the data an operator's result depends on: `materialized` or `Workspace.store`.
Store = Callable[[DataFrame], DataFrame]

_PARENT_FOLDER: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else one in Spark's own table warehouse.

    Every executor of a cluster can reach either of them.
    """
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path on shared storage."""
    root = _PARENT_FOLDER.get() or shared_root(spark)
    return f"{root.rstrip('/')}/firmscope-{purpose}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates lineage and gives the planner the actual size before it picks a join strategy.
    Without a `path` the data is left in its own scratch folder, so omit it only for job results.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "result")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def measured(
    rows: DataFrame, measure: Column, path: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with an aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialized(
        rows.observe(observation, measure.alias("measure")), path
    )
    return materialized_df, observation.get["measure"]


def lookup(
    keys_df: DataFrame, limit: int = MAX_BROADCAST_KEYS, path: str | None = None
) -> DataFrame:
    """Materialize a narrow lookup table for joins: broadcast up to `limit` rows, else shuffle."""
    return broadcast_if_small(*measured(keys_df, count("*"), path), limit)


@dataclass(frozen=True)
class Workspace:
    """A scratch folder for one job's intermediate results."""

    folder: str

    def new_path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        return materialized(rows, self.new_path())

    def measured(self, rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
        return measured(rows, measure, self.new_path())

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        return self.measured(rows, count("*"))

    def lookup(self, keys_df: DataFrame, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
        return lookup(keys_df, limit, self.new_path())

    @contextmanager
    def enclosing(self) -> Iterator[None]:
        """Use this workspace as the scratch root, so it also holds the results of nested jobs."""
        token = _PARENT_FOLDER.set(self.folder)
        try:
            yield
        finally:
            _PARENT_FOLDER.reset(token)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Create a scratch folder on shared storage and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield Workspace(folder)
    finally:
        fs.delete(hadoop_path, True)
