"""Establishment identifiers (CNPJ) and row fingerprints."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, floor, isnull, lit, pmod, when, xxhash64

from firmscope.functions.text import is_digits

# CNPJ components: company number, establishment number and check digits.
CNPJ_PARTS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")


def cnpj() -> Column:
    """Return the full CNPJ of a staged establishment, or null if any component is null."""
    return concat(*CNPJ_PARTS)


def cnpj_number() -> Column:
    """Return a staged CNPJ as a bigint, or null unless its components have 8, 4 and 2 digits."""
    company, establishment, check_digits = map(col, CNPJ_PARTS)
    is_well_formed = (
        is_digits(company, 8) & is_digits(establishment, 4) & is_digits(check_digits, 2)
    )
    return when(is_well_formed, cnpj().try_cast("bigint"))


def has_right_check_digits(number: Column) -> Column:
    """Check whether a 14-digit CNPJ ends in two valid modulo-11 check digits."""
    digits = [floor(number / 10**power) % 10 for power in reversed(range(14))]

    def compute_check_digit(preceding: list[Column]) -> Column:
        weighted_sum = sum(
            d * weight for d, weight in zip(reversed(preceding), cycle(range(2, 10)))
        )
        # 11 minus the remainder, with both 10 and 11 mapped to 0.
        return pmod(-weighted_sum, lit(11)) % 10

    return (digits[12] == compute_check_digit(digits[:12])) & (
        digits[13] == compute_check_digit(digits[:13])
    )


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Fingerprint a row with two 64-bit hashes to avoid shuffling wide rows.

    `xxhash64` skips nulls, so each value is paired with a null flag to preserve its position.
    """
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(f"fingerprint_{seed}")
        for seed in (1, 2)
    ]
