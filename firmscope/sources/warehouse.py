"""Directory layout and table accessors for the warehouse."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from firmscope import codes
from firmscope.schemas import AGGREGATES, DELIVERY_ORDER, MARTS, STAGING
from firmscope.sources import files
from firmscope.sources.tables import SplitTable, Table

AGGREGATE_PREFIX = "agg_"


class Counted(NamedTuple):
    """The establishments table version and as-of date that an aggregate was computed for."""

    version: int
    as_of: date | None = None

    @classmethod
    def of(cls, aggregate: Table) -> "Counted":
        """Parse the table's latest batch label. A missing table defaults to version 0."""
        labels = [batch.label for batch in aggregate.batches() if batch.label]
        version, _, iso_date = (labels[-1] if labels else "0").partition("_")
        return cls(int(version), date.fromisoformat(iso_date) if iso_date else None)

    @property
    def label(self) -> str:
        return f"{self.version}_{self.as_of or ''}"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse directory on storage shared by the whole cluster.

    staging/    the ten raw tables, with string columns only
    receipts/   manifests of the files that each attempt of a named load was about to write
    marts/      typed tables and aggregates
    results/    outputs of other jobs: reports, quarantine tables, history tables, live tables
    releases/   one warehouse per release, populated by the archive stream
    streams/    checkpoints and state of the streaming jobs
    export/     aggregates published for reporting
    """

    spark: SparkSession
    root: str

    def staging(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/staging/{name}", STAGING[name])

    def mart(self, name: str) -> Table:
        """Return a mart or aggregate table.

        Establishments also record the delivery that last updated them. Active establishments are
        stored separately because most aggregates count only those.
        """
        folder = f"{self.root}/marts/{name}"
        if name == "estabelecimentos":
            return SplitTable(
                self.spark,
                folder,
                f"{MARTS[name]}, remessa string, entrega_id bigint",
                key="cnpj",
                recency=DELIVERY_ORDER,
                split_on=f"situacao = '{codes.ACTIVE}'",
                mostly_unique=("cnpj", "cnpj_basico", "nome_fantasia", "email", "cep"),
            )
        return Table(self.spark, folder, MARTS.get(name) or AGGREGATES.get(name))

    def receipt(self, attempt: str) -> Table:
        return Table(self.spark, f"{self.root}/receipts/{attempt}")

    def result(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/results/{name}", schema)

    def release(self, release: str) -> "Warehouse":
        return Warehouse(self.spark, f"{self.root}/releases/{release}")

    def stream_folder(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    @property
    def export_folder(self) -> str:
        return f"{self.root}/export"

    def store_result(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table and return a DataFrame that reads it back."""
        table = self.result(name, df.schema.toNullable().toDDL())
        table.replace(df)
        return table.read()

    def aggregate_names(self) -> list[str]:
        """Return the sorted names of stored aggregates, including user-defined ones."""
        folders = files.glob(self.spark, f"{self.root}/marts/{AGGREGATE_PREFIX}*")
        names = [folder.rpartition("/")[2] for folder in folders]
        return [name for name in names if self.mart(name).exists()]

    def superseded(self) -> list[str]:
        """List directories superseded by a later write. The jobs never delete them."""
        table_folders = files.glob(
            self.spark, f"{self.root}/{{staging,marts,results}}/*"
        )
        folders = [*table_folders, self.export_folder]
        return [
            path
            for folder in folders
            for path in Table(self.spark, folder).superseded()
        ]
