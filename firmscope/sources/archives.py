"""Distributed reader for zipped or plain CSV files. Each file is loaded in full or rejected.

Zip members are not splittable, so a single task streams through each archive. That task only
splits the text into blocks of complete records and writes them to shared storage, along with the
archive's validation status. Parsing and storing the records, which is most of the work, then runs
in parallel on all executors, even when a single archive holds most of a table. Large plain files
are splittable, so multiple tasks extract records from their splits in parallel.
"""

import codecs
import logging
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    from_csv,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmscope import schemas
from firmscope.frames import broadcast_if_small, create_literal_df, union_all
from firmscope.functions.numbers import total
from firmscope.sources import files, unzip
from firmscope.sources.scratch import materialized, new_scratch_path

log = logging.getLogger(__name__)

# Pickle task code by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(unzip)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File load statuses: loaded, failed, or skipped because the file has not landed.
OK, FAILED, SKIPPED = "ok", "erro", "pulado"

ARCHIVE_KEY = ["remessa", "arquivo"]

FILE_STATUS_SCHEMA = "remessa string, arquivo string, tabela string, status string, linhas bigint, detalhe string"

# Spark's defaults would treat a backslash, and inside quotes a NUL, as an escape character.
CSV_DIALECT = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Reads the text of a landed file inside a task: `unzip.member_text` or `unzip.plain_text`.
TextReader = Callable[[Mapping], Iterator[str]]

_BYTES_PER_TASK, _MAX_TASKS = 32 << 20, 50_000

# In these encodings, decoding can start at any line feed.
_SPLITTABLE_ENCODINGS = {"utf-8", "iso8859-1", "cp1252", "ascii"}
_SPLIT_SCHEMA = "uri string, inicio bigint, fim bigint, linhas bigint"

_STATUS_PARTITION = "verdicts"
_UNPACKED_SCHEMA = (
    "remessa string, arquivo string, tabela string, registros array<string>, "
    "status string, legivel boolean, linhas bigint, detalhe string"
)
_EXTRACTED_SCHEMA = "caminho string, status string, bytes bigint, sha256 string"
_COLUMN_COUNTS = {
    table: len(columns) for table, columns in schemas.STAGING_COLUMNS.items()
}

# Parquet reads are split by row group, so small ones spread a large archive's blocks across tasks.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}
_RECORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class UnpackedArchives:
    """Decompressed archives in `folder`, partitioned by table, with one status row per archive."""

    spark: SparkSession
    folder: str

    def _part(self, name: str) -> DataFrame:
        path = f"{self.folder}/parte={name}"
        if not files.exists(self.spark, path):
            return create_literal_df(self.spark, [], _UNPACKED_SCHEMA)
        return self.spark.read.schema(_UNPACKED_SCHEMA).parquet(path)

    @cached_property
    def verdicts(self) -> DataFrame:
        """One status row per archive. `legivel` marks an intact zip, even with invalid records."""
        return self._part(_STATUS_PARTITION).drop("registros")

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.where(col("status") == FAILED)

    @cached_property
    def tally(self) -> list[Row]:
        """Counts of `readable`, `good` and `rejected` archives per `remessa` and `tabela`."""
        counts_df = self.verdicts.groupBy("remessa", "tabela").agg(
            count_if("legivel").alias("readable"),
            count_if(col("status") == OK).alias("good"),
            count_if(col("status") == FAILED).alias("rejected"),
        )
        return counts_df.collect()

    def records(self, table: str) -> DataFrame:
        """Parse the records of the table's valid archives, with `remessa` and `arquivo` first."""
        blocks_df = self._part(table)
        if count := sum(row.rejected for row in self.tally if row.tabela == table):
            rejected_df = self.rejected.where(col("tabela") == table).select(
                ARCHIVE_KEY
            )
            blocks_df = blocks_df.join(
                broadcast_if_small(rejected_df, count), ARCHIVE_KEY, "left_anti"
            )
        fields = from_csv("registro", schemas.STAGING[table], CSV_DIALECT)
        return (
            blocks_df.select(*ARCHIVE_KEY, explode("registros").alias("registro"))
            .select(*ARCHIVE_KEY, fields.alias("campos"))
            .select(*ARCHIVE_KEY, "campos.*")
        )

    def control_totals(self) -> DataFrame:
        """Count null fields (`nulos`) and characters (`caracteres`) per valid, non-empty file."""
        schema = "remessa string, arquivo string, nulos int, caracteres int"
        metric_dfs = [create_literal_df(self.spark, [], schema)]
        for table in {row.tabela for row in self.tally if row.good}:
            columns = schemas.STAGING_COLUMNS[table]
            null_count = sum(isnull(column).cast("int") for column in columns).alias(
                "nulos"
            )
            char_count = length(concat_ws("", *columns)).alias("caracteres")
            metric_dfs.append(
                self.records(table).select(*ARCHIVE_KEY, null_count, char_count)
            )
        totals = (F.sum(name).alias(name) for name in ("nulos", "caracteres"))
        return union_all(metric_dfs).groupBy(ARCHIVE_KEY).agg(*totals)

    def log_rejected(self, limit: int = 10) -> None:
        """Log a warning for each of the first `limit` rejected archives."""
        for archive in self.rejected.orderBy(ARCHIVE_KEY).take(limit):
            log.warning(
                "rejected %s/%s: %s", archive.remessa, archive.arquivo, archive.detalhe
            )


def unpack(
    archives: DataFrame, folder: str | None = None, text_of: TextReader | None = None
) -> UnpackedArchives:
    """Unpack and validate the files from `landed_archives` into a new folder on shared storage."""
    spark = archives.sparkSession
    folder = folder or new_scratch_path(spark, "unpacked")
    read_archive = partial(_read_blocks_and_status, text_of or unzip.member_text)
    unpacked_df = _flat_map_archives(
        archives, read_archive, f"{_UNPACKED_SCHEMA}, parte string"
    )
    unpacked_df.write.options(**_SMALL_ROW_GROUPS).partitionBy("parte").parquet(folder)
    return UnpackedArchives(spark, folder)


def unpack_plain(
    plain_files: DataFrame, folder: str | None = None, encoding: str = "UTF-8"
) -> UnpackedArchives:
    """Like `unpack`, but for uncompressed files. Large files are read in splits."""
    text_of = partial(unzip.plain_text, encoding=encoding)
    if codecs.lookup(encoding).name in _SPLITTABLE_ENCODINGS:
        plain_files = _compute_file_splits(plain_files, text_of)
    return unpack(plain_files, folder, text_of)


def validate_archives(archives: DataFrame) -> DataFrame:
    """Return the status rows that `unpack` would produce, without storing any records."""
    return _flat_map_archives(archives, _validate_archive, _UNPACKED_SCHEMA).drop(
        "registros"
    )


def extract_archives(
    archives: DataFrame, destination: str, path: str | None = None
) -> DataFrame:
    """Extract each archive from `landed_archives` to `destination/RELEASE/NAME.csv` in UTF-8.

    Files completed by an earlier run are kept, so an interrupted run can resume. Returns each
    archive's `status` with the size and SHA-256 of its file, materialized at `path` if given.
    """
    extract_archive = partial(
        _extract, files.qualify_path(archives.sparkSession, destination)
    )
    return materialized(
        _flat_map_archives(archives, extract_archive, _EXTRACTED_SCHEMA), path
    )


def repartition_by_size(archives: DataFrame) -> DataFrame:
    """Give each large file its own partition and hash-partition the small files.

    A file is large if it exceeds half the target partition size, so the number of large files is
    less than twice the target partition count.
    """
    spark = archives.sparkSession
    size = col("tamanho")
    file_count, total_bytes = archives.agg(F.count("*"), total("tamanho")).first()
    cores = spark.sparkContext.defaultParallelism
    target_bytes = (
        total_bytes / min(max(total_bytes // _BYTES_PER_TASK, cores), _MAX_TASKS) or 1
    )
    large_files = (
        archives.where(size > target_bytes / 2).select("tamanho", "caminho").collect()
    )
    small_bytes = total_bytes - sum(file.tamanho for file in large_files)
    num_buckets = max(
        min(int(2 * small_bytes / target_bytes), file_count - len(large_files)), 1
    )
    ranked_paths = enumerate(file.caminho for file in sorted(large_files, reverse=True))
    lookup_df = broadcast(
        create_literal_df(spark, ranked_paths, "task int, caminho string")
    )
    partition_id = coalesce(
        "task", len(large_files) + pmod(F.hash("caminho"), num_buckets)
    )
    partitioned_df = archives.join(lookup_df, "caminho", "left").repartitionById(
        len(large_files) + num_buckets, partition_id
    )
    return partitioned_df.drop("task")


def _compute_file_splits(plain_files: DataFrame, text_of: TextReader) -> DataFrame:
    """Expand large files to one row per split (`inicio` to `fim`), with the file's total `linhas`.

    Split boundaries are estimated and then validated. The first split starts on a record boundary,
    and a split that does so and holds only complete records confirms the start of the next. If any
    split fails, the file is left unsplit, to distinguish a malformed record from a wrong boundary.
    """
    size = col("tamanho")
    step = lit(_BYTES_PER_TASK).cast("long")
    large_df = plain_files.where(
        (size > 2 * step) & isnull("conteudo") & isnotnull("tabela")
    )
    if large_df.isEmpty():
        return plain_files
    split_columns = {
        "caminho": concat_ws("#", "caminho", "inicio"),
        "tamanho": coalesce(col("fim") - col("inicio"), size),
    }
    ranges_df = large_df.withColumn(
        "inicio", explode(sequence(lit(0).cast("long"), size - 1, step))
    )
    ranges_df = ranges_df.withColumn(
        "fim", least(col("inicio") + step, size)
    ).withColumns(split_columns)
    results = set(
        _flat_map_archives(
            ranges_df, partial(_validate_split, text_of), _SPLIT_SCHEMA
        ).collect()
    )

    failed_uris = {row.uri for row in results if row.linhas is None}
    record_counts = Counter()
    valid_splits = [row for row in results if row.uri not in failed_uris]
    for row in valid_splits:
        record_counts[row.uri] += row.linhas
    splits = [
        (row.uri, row.inicio, row.fim, record_counts[row.uri]) for row in valid_splits
    ]
    splits = create_literal_df(plain_files.sparkSession, splits, _SPLIT_SCHEMA)
    split_files_df = plain_files.join(
        broadcast_if_small(splits, len(valid_splits)), "uri", "left"
    )
    return split_files_df.withColumns(split_columns)


def _validate_split(text_of: TextReader, file: Mapping) -> Iterator[dict]:
    """Align a split to likely record boundaries and count its records; on failure yield only `uri`."""
    uri = file["uri"]
    num_columns = _COLUMN_COUNTS[file["tabela"]]
    try:
        offsets = {
            key: unzip.guess_record_start(uri, file[key], num_columns)
            for key in ("inicio", "fim")
        }
        count = sum(
            map(
                len,
                unzip.record_blocks(partial(text_of, {**file, **offsets}), num_columns),
            )
        )
    except (unzip.UnreadableArchive, unzip.MalformedRecord, OverflowError):
        yield {"uri": uri}
    else:
        yield {"uri": uri, **offsets, "linhas": count}


def _read_blocks_and_status(text_of: TextReader, archive: Mapping) -> Iterator[dict]:
    table = archive["tabela"]
    metadata = {
        "remessa": archive["remessa"],
        "arquivo": archive["arquivo"],
        "tabela": table,
    }
    failure = {
        **metadata,
        "parte": _STATUS_PARTITION,
        "status": FAILED,
        "legivel": False,
        "linhas": 0,
    }
    if table is None:
        yield {**failure, "detalhe": "no staging table takes a file of this name"}
        return
    count = 0
    try:
        for block in unzip.record_blocks(
            partial(text_of, archive), _COLUMN_COUNTS[table]
        ):
            count += len(block)
            yield {**metadata, "parte": table, "registros": block}
    except unzip.UnreadableArchive as error:
        yield {**failure, "detalhe": str(error)}
    except unzip.MalformedRecord as error:
        yield {**failure, "detalhe": str(error), "legivel": True}
    else:
        # Only the first split emits the status row, which covers the whole file.
        if not archive.get("inicio"):
            count = archive.get("linhas") or count
            yield {
                **metadata,
                "parte": _STATUS_PARTITION,
                "status": OK,
                "legivel": True,
                "linhas": count,
            }


def _validate_archive(archive: Mapping) -> Iterator[dict]:
    rows = _read_blocks_and_status(unzip.member_text, archive)
    return (row for row in rows if row["parte"] == _STATUS_PARTITION)


def _extract(destination: str, archive: Mapping) -> Iterator[dict]:
    target = f"{destination}/{archive['remessa']}/{archive['arquivo']}.csv"
    try:
        size, digest = unzip.extract(archive, target)
    except unzip.UnreadableArchive:
        yield {"caminho": archive["caminho"], "status": FAILED}
    else:
        yield {
            "caminho": archive["caminho"],
            "status": OK,
            "bytes": size,
            "sha256": digest,
        }


def _flat_map_archives(
    archives: DataFrame, func: Callable[[Mapping], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each archive. Small archives share Arrow batches; large ones span several."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, record_count = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            for row in func(archive):
                rows.append(row)
                record_count += 1 + len(row.get("registros", ()))
                if record_count >= _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, record_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return repartition_by_size(archives).mapInArrow(process_partition, schema)
