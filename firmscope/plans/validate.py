"""Validate staged establishments and split them into valid and quarantine tables."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmscope.operators.quality import with_validation_errors
from firmscope.session import run_concurrently
from firmscope.sources.warehouse import Warehouse

VALID_TABLE = "valid_establishments"
QUARANTINE_TABLE = "quarantined_establishments"


class ValidationResult(NamedTuple):
    """The stored valid and quarantined rows."""

    valid: DataFrame
    quarantined: DataFrame


def validate_establishments(
    warehouse: Warehouse,
    estabelecimentos: DataFrame,
    cnaes: DataFrame,
    municipios: DataFrame,
    as_of: date | None = None,
) -> ValidationResult:
    """Write each row, with all its columns, to either the valid table or the quarantine table.

    Quarantined rows have an extra `falhas` column listing their validation errors.
    """
    validated_df = with_validation_errors(
        estabelecimentos, cnaes, municipios, as_of or date.today()
    )
    is_valid = col("falhas") == ""
    write_tasks = [
        partial(
            warehouse.store_result,
            VALID_TABLE,
            validated_df.filter(is_valid).drop("falhas"),
        ),
        partial(
            warehouse.store_result, QUARANTINE_TABLE, validated_df.filter(~is_valid)
        ),
    ]
    return ValidationResult(*run_concurrently(warehouse.spark, write_tasks))
