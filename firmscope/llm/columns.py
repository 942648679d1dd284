"""Document column expressions shared across operators."""

import string
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# All non-alphanumeric ASCII characters. They are listed individually because Java's regex engine
# matches listed characters with a single table lookup but tests ranges sequentially.
_SEPARATORS = "[%s]+" % "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


def document_key() -> Column:
    """Build a compact join key, `doc`, that distinguishes documents with duplicate or null ids.

    The key sorts by id, and null ids inside the struct compare equal in joins.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters."""
    return array_remove(split(text, _SEPARATORS), "")


def shingle_hashes(tokens: Column, width: int) -> Column:
    """Compute a 64-bit hash per `width`-word shingle. Shorter non-empty input yields one hash."""
    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (width - 1), lit(1)))
    return transform(
        start_tokens,
        lambda token, i: xxhash64(
            token, *(get(tokens, i + k) for k in range(1, width))
        ),
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def threshold_as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so rounding does not drop boundary pairs."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a similarity threshold lies in (0, 1], not at {threshold}")
    return Fraction(threshold).limit_denominator(10_000)
