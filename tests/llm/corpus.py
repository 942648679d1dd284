"""Synthetic documents and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Iterable
from fractions import Fraction

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmscope.frames import create_literal_df
from tests.support import assert_same_rows, collect_rows

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """blob body cell count digest doc draw found good held_out host kept key lines page path
    place probability rule score set size strata tokens topic verdict weight words""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no five-word shingle."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


VERY_LONG_TEXT = generate_text("long", 250_000)

EDGE_CASE_ROWS = [
    (None, generate_text("no id", 30)),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (9004, "?! ... 123"),
    (9005, generate_text("twice", 40)),
    (9005, generate_text("twice", 40)),
    (9006, generate_text("one id", 20)),
    (9006, generate_text("two texts", 20)),
    (9007, "Ünïcödé ΣΊΣΥΦΟΣ İ 😀 中文\0nul\r\nend   x"),
    (9008, VERY_LONG_TEXT),
    (9009, "z" * 30_000),
    (-9010, "one"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ID, text, `extra_schema` and conflicting columns."""
    schema = "doc_id long, text string" + (extra_schema and f", {extra_schema}")
    return with_conflicting_columns(create_literal_df(spark, rows, schema).coalesce(3))


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def shingles(text: str | None, width: int = 5) -> frozenset[tuple]:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def is_similar(a: frozenset, b: frozenset, threshold: float = 0.8) -> bool:
    overlap = len(a & b)
    return overlap > 0 and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
        str(threshold)
    )


def assert_agrees_with_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(statement))
    actual = result_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
