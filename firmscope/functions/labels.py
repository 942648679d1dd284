"""Display labels in Brazilian format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_number,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    substr,
    transform,
    translate,
    upper,
    when,
)

# Number of trailing characters kept in a truncated label, and the width reserved for them.
_TAIL_LENGTH = 16
_TAIL_WIDTH = 20


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so `D'OESTE-MIRIM` becomes `D'Oeste-Mirim`.

    Spark's `initcap` only treats spaces as word boundaries.
    """
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)

    def capitalise(token: Column) -> Column:
        return concat(upper(token.substr(1, 1)), lower(substr(token, lit(2))))

    return array_join(transform(tokens, capitalise), "")


def shortened(text: Column, limit: int = 52) -> Column:
    """Truncate text longer than `limit` in the middle; similar descriptions differ at the end."""
    head = regexp_replace(left(text, lit(limit - _TAIL_WIDTH)), r"(?U)\s+\z", "")
    tail = regexp_replace(right(text, lit(_TAIL_LENGTH)), r"(?U)\A\s+", "")
    return when(length(text) > limit, concat(head, lit("… "), tail)).otherwise(text)


def number_label(number: Column) -> Column:
    """Format an integer with dots as thousands separators, e.g. `1.234.567`."""
    return translate(format_number(number, 0), ",", ".")


def format_percent(percent: Column, decimals: int = 1) -> Column:
    """Format a percentage with a decimal comma and no thousands separator, e.g. `12,5%`."""
    return concat(translate(format_number(percent, decimals), ".,", ","), lit("%"))
