"""Clean and decode the registry's text fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    split,
    split_part,
    transform,
)

from firmscope import codes

# Names are padded with spaces and no-break spaces. Tabs and line breaks count as content.
PADDING_CHARS = " \N{NO-BREAK SPACE}"

# A valid trade name has three consecutive Latin-1 letters; masked values such as "****" do not.
VALID_NAME_PATTERN = "[A-Za-zÀ-ÿ]{3}"


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def unpadded(text: Column) -> Column:
    return btrim(text, lit(PADDING_CHARS))


def cleaned(text: Column) -> Column:
    """Trim padding and convert empty strings to null."""
    return empty_as_null(unpadded(text))


def is_digits(text: Column, length: int) -> Column:
    """Check whether the text is exactly `length` ASCII digits."""
    return text.rlike(rf"\A[0-9]{{{length}}}\z")


def map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label. Unmapped codes and nulls pass through unchanged."""
    case_expr = F
    for value, label in labels.items():
        case_expr = case_expr.when(code == value, label)
    return case_expr.otherwise(code)


def map_division_to_sector(column: str) -> Column:
    """Map the activity division in `column` to its sector, comparing ranges lexicographically."""
    when_clauses = " ".join(
        f"WHEN {column} >= '{first}' AND {column} <= '{last}' THEN '{name}'"
        for first, last, name in codes.SECTORS
    )
    return expr(f"CASE {when_clauses} ELSE '{codes.UNCLASSIFIED}' END")


def is_real_name(trade_name: Column) -> Column:
    return trade_name.rlike(VALID_NAME_PATTERN)


def email_domain(address: Column) -> Column:
    """Extract the lowercase domain: the text after the first `@`, up to the next `@` or the end."""
    return lower(split_part(address, lit("@"), lit(2)))


def code_set(comma_separated: Column) -> Column:
    """Split on commas into distinct, trimmed, non-empty codes. Null yields an empty array."""
    items = transform(split(coalesce(comma_separated, lit("")), ","), unpadded)
    return array_distinct(array_remove(items, ""))
