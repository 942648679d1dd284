"""The registry's CSV dialect: no header, `;` delimiter, `"` quotes, escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmscope.sources.archives import ARCHIVE_KEY, unpack_plain
from firmscope.sources.unzip import MalformedRecord


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], table: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files into the columns of a staging table, by position. Empty fields are null.

    Records are split the same way as in archives: they may end in LF or CRLF, and quoted line
    breaks are preserved. Any malformed record fails the call, regardless of downstream projections
    or filters.
    """
    listing_df = spark.read.load(
        paths if isinstance(paths, str) else list(paths), "binaryFile"
    )
    files_df = listing_df.select(
        *(col("path").alias(name) for name in ("caminho", "arquivo", "uri")),
        col("length").alias("tamanho"),
        lit(None).cast("binary").alias("conteudo"),
        lit("").alias("remessa"),
        lit(table).alias("tabela"),
    )
    unpacked = unpack_plain(files_df, encoding=encoding)
    if rejected_file := unpacked.rejected.first():
        raise MalformedRecord(f"{rejected_file.arquivo}: {rejected_file.detalhe}")
    return unpacked.records(table).drop(*ARCHIVE_KEY)
