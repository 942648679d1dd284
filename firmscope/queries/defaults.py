"""Defaults that keep the built-in queries' results independent of the current date."""

from datetime import date

from pyspark.sql import SparkSession

from firmscope.operators.selection import Selection
from firmscope.sources.scratch import new_scratch_path
from firmscope.sources.warehouse import Counted, Warehouse

# The release contained in the input tables, and its reporting date.
STAGED_RELEASE = "2026-07-19"
AS_OF = date(2026, 8, 6)

# Reporting date for the incremental deliveries in the input tables.
UPDATED_AS_OF = date(2026, 12, 31)

# Default state, sector and year filters for reports that accept a selection.
DEFAULT_SELECTION = Selection(
    states=("SP", "MG", "PR"),
    sectors=("Comércio", "Construção"),
    first_year=2010,
    last_year=2025,
)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def resolve_as_of_date(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> date:
    """Return `as_of` if given. Otherwise, use `AS_OF` for input tables; for a warehouse, use the
    as-of date of its monthly openings aggregate, or today if that has not been built yet.
    """
    warehouse = Warehouse(spark, folder)
    cutoff = as_of or Counted.of(warehouse.mart("agg_abertura_mensal")).as_of
    return cutoff or (
        date.today() if warehouse.staging("estabelecimentos").exists() else AS_OF
    )
