"""The landing zone: monthly releases stored as `RELEASE/NAME.zip`, and their target tables.

A landing DataFrame has one row per file: its relative path `caminho`, its size `tamanho`, and
either its bytes `conteudo` or the `uri` at which a task can open it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    lit,
    lower,
    octet_length,
    regexp_extract,
    substring_index,
    when,
)

from firmscope import schemas
from firmscope.frames import create_literal_df
from firmscope.functions.numbers import total
from firmscope.sources import files, unzip
from firmscope.sources.inputs import create_stream_reader, stream_parquet

# Pickle task code by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(unzip)

# The groups in which the registry publishes its files, mapped to their file name prefixes.
FILE_GROUPS = {
    "refs": ("Cnaes", "Motivos", "Municipios", "Naturezas", "Paises", "Qualificacoes"),
    "empresas": ("Empresas",),
    "estabelecimentos": ("Estabelecimentos",),
    "socios": ("Socios",),
    "simples": ("Simples",),
}

# These files come in numbered parts. Ten are expected, but any extra parts are also loaded.
SPLIT_PREFIXES = ("Empresas", "Estabelecimentos", "Socios")
EXPECTED_PARTS = 10

_PREFIXES = [prefix for prefixes in FILE_GROUPS.values() for prefix in prefixes]
_PREFIX = r"\A[A-Za-z]*"
_RELEASE = "20[0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_IN_RELEASE = rf"\A({_RELEASE})/"
_ARCHIVE, _EXTRACTED = (
    rf"{_IN_RELEASE}([^/]*)\.{suffix}\z" for suffix in ("zip", "csv")
)


@dataclass(frozen=True)
class FileRequest:
    """Selects the files of a release to process: `file` if set, otherwise `group`, otherwise all.

    Selects the archives by default, or the extracted UTF-8 `NAME.csv` files if `extracted` is set.
    """

    group: str | None = None
    file: str | None = None
    extracted: bool = False

    def __post_init__(self) -> None:
        if self.group is not None and self.group not in FILE_GROUPS:
            raise ValueError(
                f"unknown group {self.group!r}; choose from {', '.join(FILE_GROUPS)}"
            )
        if self.file is not None and re.match(_PREFIX, self.file)[0] not in _PREFIXES:
            raise ValueError(f"no staging table takes a file named {self.file!r}")

    def covers(self) -> Column:
        """Return a predicate on `arquivo` or `tabela` that matches the requested files."""
        if self.file:
            return col("arquivo") == self.file
        if self.group:
            return col("tabela").isin(
                [prefix.lower() for prefix in FILE_GROUPS[self.group]]
            )
        return lit(True)


ALL_FILES = FileRequest()


def is_file_table(path: str) -> bool:
    """Return whether the landing zone is a Parquet table of files, not a folder of releases."""
    return path.rstrip("/").endswith(".parquet")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing DataFrame from a folder or a file table."""
    if is_file_table(path):
        return from_file_table(spark.read.schema(schemas.LANDED_FILES).parquet(path))
    return _list_release_files(spark, path, _list_release_names(spark, path))


def read_release(
    spark: SparkSession, path: str, release: str | None = None
) -> DataFrame:
    """List only the files of the given release, or the latest. A file table is read in full."""
    if is_file_table(path):
        return read_landing(spark, path)
    releases_desc = reversed(_list_release_names(spark, path))
    listings = (
        _list_release_files(spark, path, [name])
        for name in releases_desc
        if release in (None, name)
    )
    return next(
        (df for df in listings if not df.isEmpty()),
        _list_release_files(spark, path, []),
    )


def stream_landing(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they land in a folder or a file table."""
    if is_file_table(path):
        return from_file_table(
            stream_parquet(spark, path, schemas.LANDED_FILES, files_per_batch)
        )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    listing_df = create_stream_reader(spark, schema, files_per_batch).load(
        f"{path}/*/*.zip", "binaryFile"
    )
    return listing_df.select(
        substring_index("path", "/", -2).alias("caminho"),
        col("length").alias("tamanho"),
        lit(None).cast("binary").alias("conteudo"),
        col("path").alias("uri"),
    )


def from_file_table(files_df: DataFrame) -> DataFrame:
    """Convert a table or stream with `caminho` and `conteudo` columns to a landing DataFrame."""
    return files_df.select(
        "caminho",
        octet_length("conteudo").cast("bigint").alias("tamanho"),
        "conteudo",
        lit(None).cast("string").alias("uri"),
    )


def _list_release_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        path.rpartition("/")[2]
        for path in files.list_folders(spark, f"{folder}/{_RELEASE}")
    ]


def _list_release_files(
    spark: SparkSession, folder: str, releases: list[str]
) -> DataFrame:
    """List paths and sizes, one task per release. `binaryFile` would skip empty or hidden files."""
    root = files.qualify_path(spark, folder)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = unzip.resolve(root)
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            entries = fs.get_file_info(
                FileSelector(f"{base_path}/{releases[index]}", recursive=True)
            )
            if sizes := {
                e.path[len(base_path) + 1 :]: e.size for e in entries if e.is_file
            }:
                yield pa.record_batch(
                    {"caminho": list(sizes), "tamanho": list(sizes.values())}
                )

    indices_df = spark.range(0, len(releases), 1, len(releases) or 1)
    return indices_df.mapInArrow(
        list_files, "caminho string, tamanho bigint"
    ).withColumns(
        {
            "conteudo": lit(None).cast("binary"),
            "uri": concat(lit(f"{root}/"), "caminho"),
        }
    )


def _target_table(file_name: Column) -> Column:
    prefix = regexp_extract(file_name, _PREFIX, 0)
    return when(prefix.isin(_PREFIXES), lower(prefix))


def _filter_release_files(landing_df: DataFrame) -> DataFrame:
    path = col("caminho")
    return landing_df.filter(path.rlike(_IN_RELEASE)).withColumn(
        "remessa", substring_index(path, "/", 1)
    )


def landed_archives(
    landing_df: DataFrame, release: str | None = None, request: FileRequest = ALL_FILES
) -> DataFrame:
    """Select the requested archives of one or all releases; add `remessa`, `arquivo` and `tabela`.

    The file name's alphabetic prefix determines the table (case-sensitive). The table is null for
    unknown prefixes.
    """
    path = col("caminho")
    pattern = _EXTRACTED if request.extracted else _ARCHIVE
    if release:
        landing_df = landing_df.filter(path.startswith(f"{release}/"))
    return (
        _filter_release_files(landing_df)
        .filter(path.rlike(pattern))
        .withColumn("arquivo", regexp_extract(path, pattern, 2))
        .withColumn("tabela", _target_table(col("arquivo")))
        .filter(request.covers())
    )


def latest_releases(landing_df: DataFrame, limit: int) -> list[str]:
    """Return up to `limit` release names, newest first. Raises if no release has landed."""
    releases_df = (
        _filter_release_files(landing_df)
        .select("remessa")
        .distinct()
        .orderBy(desc("remessa"))
    )
    names = [row.remessa for row in releases_df.take(limit)]
    if not names:
        raise FileNotFoundError(
            "no release has landed: expected folders named like 2026-07-19"
        )
    return names


def resolve_release(landing_df: DataFrame, release: str | None = None) -> str:
    """Return the given release, defaulting to the latest. Raises if it has not landed."""
    if not release:
        return latest_releases(landing_df, 1)[0]
    if _filter_release_files(landing_df).filter(col("remessa") == release).isEmpty():
        raise FileNotFoundError(f"release {release} has not landed")
    return release


def list_releases(landing_df: DataFrame, release: str | None = None) -> DataFrame:
    """Return the archive count and bytes per release; `mais_recente` flags the release to load."""
    is_archive = col("caminho").rlike(_ARCHIVE)
    return (
        _filter_release_files(landing_df)
        .groupBy("remessa")
        .agg(
            count_if(is_archive).alias("arquivos"),
            total("tamanho", is_archive).alias("bytes"),
        )
        .withColumn(
            "mais_recente", col("remessa") == resolve_release(landing_df, release)
        )
    )


def expected_files(spark: SparkSession, request: FileRequest = ALL_FILES) -> DataFrame:
    """Return the requested file names expected in a complete release, with `grupo` and `tabela`."""
    group_by_file = {
        f"{prefix}{part}": group
        for group, prefixes in FILE_GROUPS.items()
        for prefix in prefixes
        for part in (range(EXPECTED_PARTS) if prefix in SPLIT_PREFIXES else [""])
    }
    if request.file:
        group_by_file.setdefault(request.file, None)
    expected_df = create_literal_df(
        spark, group_by_file.items(), "arquivo string, grupo string"
    )
    return expected_df.withColumn("tabela", _target_table(col("arquivo"))).filter(
        request.covers()
    )


def route_files(
    landing_df: DataFrame, release: str | None = None, request: FileRequest = ALL_FILES
) -> DataFrame:
    """Return one row per expected or landed file, with its group, table and presence flag."""
    landed_df = landed_archives(
        landing_df, resolve_release(landing_df, release), request
    )
    return (
        expected_files(landing_df.sparkSession, request)
        .join(landed_df.select("arquivo", "caminho"), "arquivo", "full")
        .select(
            "arquivo",
            "grupo",
            _target_table(col("arquivo")).alias("tabela"),
            col("caminho").isNotNull().alias("presente"),
        )
    )
