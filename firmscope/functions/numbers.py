"""Amount parsing, plus sums and percentages that default to zero on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, try_divide, when

_DECIMAL_NUMBER = (
    r"\A *[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)


def parse_amount(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point. Other input, e.g. `1.000,50`, is null."""
    amount = replace(text, lit(","), lit(".")).try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(amount) < float("inf")), amount)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 instead of null if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * `numerator` / `denominator` without rounding, or 0 if `denominator` is 0."""
    return coalesce(try_divide(100.0 * numerator, denominator), lit(0.0))
