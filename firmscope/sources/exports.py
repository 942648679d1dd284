"""Published aggregates: Parquet datasets and a JSON manifest that any tool can read.

    export/agg_situacao.parquet  ...  meta.json

These paths are stable. `meta.json` is removed while the datasets are swapped and is written last,
so its presence marks a complete export. Each export is also kept as a numbered edition in the same
folder. This library reads the latest committed edition, so a running report never mixes releases.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from firmscope import schemas
from firmscope.frames import create_literal_df
from firmscope.profiling import column_statistics
from firmscope.session import run_concurrently
from firmscope.sources import files
from firmscope.sources.scratch import measured
from firmscope.sources.tables import FULL, Table

MANIFEST_FILE = "meta.json"

# The consolidated fact table is for ad hoc analysis; the standard reports do not use it.
REPORT_AGGREGATES = tuple(
    name for name in schemas.AGGREGATES if name != "agg_fato_empresas"
)


@dataclass(frozen=True)
class Export:
    """An export edition: aggregates by table name and a single-row manifest (empty if missing)."""

    aggregates: dict[str, DataFrame]
    manifest: DataFrame

    def made_on(self) -> date | None:
        """Return the as-of date of the aggregates, if the manifest records one."""
        row = self.manifest.first()
        return date.fromisoformat(row.gerado_em) if row and row.gerado_em else None

    def profile(self) -> DataFrame:
        """Return the type and the row, null and distinct counts per aggregate column, as read."""
        return (
            column_statistics(self.aggregates)
            .withColumnRenamed("tabela", "agregado")
            .withColumn("remessa", self.manifest.select("remessa").scalar())
        )


def write_export(
    folder: str,
    aggregates: Mapping[str, DataFrame],
    establishments: DataFrame,
    today: date,
    release: str | None = None,
    loaded: int | None = None,
) -> str:
    """Commit a new edition, publish it at the stable paths, and return the edition's path.

    The manifest records the row counts observed during the write. Nothing is deleted: the previous
    contents of the stable paths are moved into the new edition and are superseded along with it.
    The establishments are counted unless their count is passed as `loaded`.
    """
    spark = establishments.sparkSession
    edition = Table(spark, folder).commit(
        partial(_write_edition, aggregates, establishments, today, release, loaded),
        FULL,
    )
    for pattern in (MANIFEST_FILE, "agg_*.parquet"):
        for path in files.glob(spark, f"{folder}/{pattern}"):
            files.move(spark, path, f"{edition}/_replaced/{path.rpartition('/')[2]}")
    for name in aggregates:
        files.move(
            spark, f"{edition}/_outgoing/{name}.parquet", f"{folder}/{name}.parquet"
        )
    files.move(
        spark, f"{edition}/_outgoing/{MANIFEST_FILE}", f"{folder}/{MANIFEST_FILE}"
    )
    return edition


def _write_edition(
    aggregates: Mapping[str, DataFrame],
    establishments: DataFrame,
    today: date,
    release: str | None,
    loaded: int | None,
    edition: str,
) -> None:
    spark = establishments.sparkSession
    output_dirs = (edition, f"{edition}/_outgoing")
    write_tasks = [
        partial(measured, df, F.count("*"), f"{output_dir}/{name}.parquet")
        for output_dir in output_dirs
        for name, df in aggregates.items()
    ]
    if loaded is None:
        loaded, *results = run_concurrently(spark, [establishments.count, *write_tasks])
    else:
        results = run_concurrently(spark, write_tasks)
    manifest = {
        "gerado_em": today.isoformat(),
        "remessa": release or "",
        "estabelecimentos_carregados": loaded,
        "agregados": dict(
            sorted((name, count) for name, (_, count) in zip(aggregates, results))
        ),
    }
    for output_dir in output_dirs:
        files.write_text(
            spark,
            f"{output_dir}/{MANIFEST_FILE}",
            json.dumps(manifest, indent=2) + "\n",
        )


def read_export(
    spark: SparkSession, folder: str, names: Iterable[str] = REPORT_AGGREGATES
) -> Export:
    """Read the current edition of an export folder, or a specific edition given its path.

    Raises FileNotFoundError if an aggregate is missing. The manifest is optional.
    """
    editions = Table(spark, folder).batches()
    edition = editions[-1].path if editions else folder
    paths = {name: f"{edition}/{name}.parquet" for name in names}
    if missing := [
        name for name, path in paths.items() if not files.exists(spark, path)
    ]:
        raise FileNotFoundError(f"{edition} lacks {', '.join(missing)}")
    aggregates = {
        name: spark.read.schema(schemas.AGGREGATES[name]).parquet(path)
        for name, path in paths.items()
    }
    return Export(aggregates, read_manifest(spark, edition))


def read_manifest(spark: SparkSession, edition: str) -> DataFrame:
    """Read an edition's manifest as a single row, or an empty DataFrame if it is missing."""
    path = f"{edition}/{MANIFEST_FILE}"
    if not files.exists(spark, path):
        return create_literal_df(spark, [], schemas.MANIFEST)
    return spark.read.schema(schemas.MANIFEST).json(
        path, multiLine=True, mode="FAILFAST"
    )


def manifest_entries(manifest_df: DataFrame) -> DataFrame:
    """Explode the manifest into one row per aggregate."""
    return manifest_df.select(
        explode("agregados").alias("agregado", "linhas"),
        "gerado_em",
        "remessa",
        "estabelecimentos_carregados",
    )
