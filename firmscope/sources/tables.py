"""Versioned Parquet tables with atomic commits.

A table is a folder of batches, each a regular Spark Parquet output, plus one small file per version
that lists the batches in that version:

    estabelecimentos/000001-full-3fa85f64/  000002-added-9c1d2e77-run7/  versions/1  versions/2

A commit writes its batch first and the version file last. Nothing is overwritten, so readers never
see a partial write and an interrupted job leaves the table unchanged. Reads and writes need no
directory listing, regardless of the number of batches. Concurrent writers are not supported.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from firmscope.frames import get_latest_per_key, create_literal_df
from firmscope.session import changed_settings
from firmscope.sources import files

FULL, ADDED = "full", "added"
SUCCESS_MARKER = "_SUCCESS"

_BATCH_NAME = re.compile(rf"/([0-9]+)-({FULL}|{ADDED})-[0-9a-f]+(?:-([\w.-]+))?\Z")


@dataclass(frozen=True)
class Batch:
    """Metadata for one write to a table, parsed from its folder name."""

    number: int
    kind: str
    label: str | None
    path: str


def _parse_batches(paths: list[str]) -> list[Batch]:
    matches = filter(None, map(_BATCH_NAME.search, paths))
    return [Batch(int(match[1]), match[2], match[3], match.string) for match in matches]


def validate_label(label: str) -> str:
    """Return the label, or raise ValueError if it is not safe to use in a folder name."""
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


@dataclass(frozen=True)
class Table:
    """A versioned table. If no `schema` is declared, it is inferred from the files."""

    spark: SparkSession
    folder: str
    schema: str | None = None

    @property
    def versions_folder(self) -> str:
        return f"{self.folder}/versions"

    def batches(self, version: int | None = None) -> list[Batch]:
        """Return the batches in the given version, defaulting to the latest."""
        version = self.version() if version is None else version
        names = (
            files.read_text(self.spark, f"{self.versions_folder}/{version}")
            if version
            else ""
        )
        return _parse_batches([f"{self.folder}/{name}" for name in names.split()])

    def exists(self) -> bool:
        return not self._lacks(1)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Versions are contiguous, so it can be found by exponential search.
        """
        upper_bound = next(
            2**exponent for exponent in count() if self._lacks(2**exponent)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the given or latest version. Later writes do not affect it."""
        return self.scan(self.batches(version))

    def scan(self, batches: list[Batch]) -> DataFrame:
        """Read the rows of the given batches as written, without merging them."""
        if not batches:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(batch.path for batch in batches))

    def declare(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(create_literal_df(self.spark, [], self.schema))

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically replace the table's contents with `df`."""
        self._write(df, FULL, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` unless a current batch has this `label`, which makes retries idempotent."""
        if not label or all(batch.label != label for batch in self.batches()):
            self._write(df, ADDED, label)

    def commit(
        self, write_batch: Callable[[str], None], kind: str, label: str | None = None
    ) -> str:
        """Write a batch with `write_batch`, commit it as the next version, and return its path."""
        version = self.version()
        suffix = f"-{validate_label(label)}" if label else ""
        path = f"{self.folder}/{version + 1:06d}-{kind}-{uuid.uuid4().hex[:8]}{suffix}"
        write_batch(path)
        existing_paths = (
            [batch.path for batch in self.batches(version)] if kind == ADDED else []
        )
        names = "".join(
            f"{batch_path.rpartition('/')[2]}\n"
            for batch_path in [*existing_paths, path]
        )
        files.write_text(self.spark, f"{self.versions_folder}/{version + 1}", names)
        return path

    def superseded(self) -> list[str]:
        """Return batch folders the current version does not use, for a retention job to delete."""
        active = self.batches()
        all_batches = _parse_batches(files.glob(self.spark, f"{self.folder}/*"))
        active_names = tuple(batch.path.rpartition("/")[2] for batch in active)
        candidates = (
            batch.path
            for batch in all_batches
            if active and batch.number <= active[-1].number
        )
        return [path for path in candidates if not path.endswith(active_names)]

    def _lacks(self, version: int) -> bool:
        return not files.exists(self.spark, f"{self.versions_folder}/{version}")

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        self.commit(df.write.parquet, kind, label)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table: an appended row replaces all earlier rows with the same `key`.

    An upsert writes only the changed rows, one per key; readers merge them with the last full
    batch. Appended rows with the same key are deduplicated, keeping the greatest by `recency`.
    """

    key: str
    recency: tuple[str, ...]

    def read(self, version: int | None = None) -> DataFrame:
        batches = self.batches(version)
        base_df = self.scan(batches[:1])
        if len(batches) == 1:
            return base_df
        unchanged_df = base_df.join(self.scan(batches[1:]), self.key, "left_anti")
        return unchanged_df.unionByName(self.latest(batches[1:])).select(
            base_df.columns
        )

    def latest(self, batches: list[Batch]) -> DataFrame:
        """Return the latest row for each key in the given appended batches."""
        df = self.scan(batches)
        return (
            get_latest_per_key(df, [self.key], self.recency) if len(batches) > 1 else df
        )

    def compact(self) -> None:
        """Merge the appended rows into a new full batch, so reads no longer need a join."""
        if len(self.batches()) > 1:
            self.replace(self.read())


@dataclass(frozen=True, kw_only=True)
class SplitTable(KeyedTable):
    """A keyed table whose full batches are partitioned by the SQL predicate `split_on`.

    Readers filter as usual: predicate pushdown skips files using Parquet statistics or
    dictionaries. This only works for columns present in the file, so a full batch includes every
    declared column. Dictionary encoding is disabled for the high-cardinality `mostly_unique`
    columns, because each open file would build a dictionary for no benefit.
    """

    split_on: str
    mostly_unique: tuple[str, ...] = ()

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
            if field.name not in df.columns
        }
        is_match = expr(self.split_on).eqNullSafe(True)
        writer = df.withColumns(
            {**missing_columns, "matching": is_match}
        ).write.partitionBy("matching")
        for column in self.mostly_unique:
            writer = writer.option(f"parquet.enable.dictionary#{column}", False)
        # Allow more concurrent writers than the two partitions to avoid a sort in each task.
        with changed_settings(
            df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 3}
        ):
            self.commit(writer.parquet, FULL, label)

    def scan(self, batches: list[Batch]) -> DataFrame:
        if not batches:
            return super().scan(batches)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(batch.path for batch in batches))
