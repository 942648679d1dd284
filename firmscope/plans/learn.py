"""Write a model's output together with its evaluation report."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's stored output and evaluation report."""

    output: DataFrame
    report: DataFrame


def write_with_report(
    warehouse: Warehouse,
    name: str,
    output_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
) -> ModelResult:
    """Write `output_df` to the result table `name` and its report to `<name>_report`."""
    stored_df = warehouse.store_result(name, output_df)
    report_table = f"{name}_report"
    report_df = warehouse.store_result(report_table, build_report(stored_df))
    if log.isEnabledFor(logging.INFO):
        first_rows = [row.asDict() for row in report_df.take(3)]
        log.info(
            "%s is in %s and begins with %s",
            report_table,
            warehouse.result(report_table).folder,
            first_rows,
        )
    return ModelResult(stored_df, report_df)
