"""Report filters for state, sector and year, and helpers that apply them to aggregate tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmscope.functions.dates import is_in_date_range


@dataclass(frozen=True)
class Selection:
    """Report filters. An empty `states` or `sectors` list matches all values, including unknowns.

    `last_full_year` is the most recent complete year. It is the upper bound for cohorts and the
    reference year for the openings KPI.
    """

    states: Sequence[str] = ()
    sectors: Sequence[str] = ()
    first_year: int = 2006
    last_year: int = 2026
    last_full_year: int = 2025

    @classmethod
    def as_of(
        cls,
        ref_date: date,
        states: Sequence[str] = (),
        sectors: Sequence[str] = (),
        years: Sequence[int] | None = None,
    ) -> "Selection":
        """Create a selection as of `ref_date`. `years` defaults to that year and the prior 20."""
        return cls(
            states,
            sectors,
            *(years or (ref_date.year - 20, ref_date.year)),
            ref_date.year - 1,
        )


NATIONWIDE = Selection()


def slice_dimensions(
    df: DataFrame, selection: Selection, by_state: bool = True, by_sector: bool = True
) -> DataFrame:
    """Filter to the selected states and sectors, skipping any filter whose column is absent."""
    filters = {
        "uf": selection.states if by_state else (),
        "setor": selection.sectors if by_sector else (),
    }
    for column in df.columns:
        if values := filters.get(column):
            df = df.filter(col(column).isin(list(values)))
    return df


def slice_months(df: DataFrame, selection: Selection) -> DataFrame:
    """Filter to rows whose `mes` falls within the selected years."""
    start_date = date(selection.first_year, 1, 1)
    end_date = date(selection.last_year, 12, 31)
    return df.filter(is_in_date_range(col("mes"), start_date, end_date))


def slice_cohorts(df: DataFrame, selection: Selection) -> DataFrame:
    """Filter to rows whose `ano_abertura` is a complete year within the selected range."""
    end_year = min(selection.last_year, selection.last_full_year)
    return df.filter(col("ano_abertura").between(selection.first_year, end_year))
