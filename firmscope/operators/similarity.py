"""An exact edit-distance similarity join that uses blocking to avoid large all-pairs comparisons.

Strings are bucketed so that any two within two edits share at least one bucket, and distances are
computed only within buckets. The initial buckets are defined by key and length. Oversized buckets
are split using the pigeonhole principle (Li et al., "Pass-Join", 2011): two edits affect at most
two of a string's four segments, so the other two appear unchanged in any match. Each choice of
edited segments defines a new bucket, whose strings share the unchanged half. Buckets that remain
oversized, such as when many names share a prefix, are split again on the unmatched half.

Each bucket entry holds the full `text`, the remainder not yet matched within the bucket (`rest`),
and how much longer it is than its candidate matches (`growth`). An entry is flagged `original` if
it was segmented without adjusting for edits. Every pair has an `original` on its shorter side.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    xxhash64,
)

from firmscope.frames import ensure_min_partitions, union_all
from firmscope.sources.scratch import Workspace, materialized, workspace

MAX_EDITS = 2

# The indices of the two edited segments, and the change in length of the first.
# The shift only matters when it offsets an unchanged segment between the two.
_EDIT_POSITIONS = [
    (i, j, shift)
    for i, j in combinations(range(4), 2)
    for shift in (range(-1, MAX_EDITS + 1) if j > i + 1 else [0])
]


def find_fuzzy_matches(
    df: DataFrame, key_col: str, text_col: str, max_bucket_size: int = 32
) -> DataFrame:
    """Find all pairs of distinct strings within two edits per key: `first`, `second`, `distance`.

    Buckets with more than `max_bucket_size` `original` entries are split. This affects performance
    but not the result.
    """
    texts = df.select(col(key_col).alias("key"), col(text_col).alias("text")).dropna()
    with workspace(df.sparkSession, "spellings") as scratch:
        return materialized(
            _find_fuzzy_pairs(texts, max_bucket_size, scratch).withColumnRenamed(
                "key", key_col
            )
        )


def _find_fuzzy_pairs(
    texts: DataFrame, max_bucket_size: int, scratch: Workspace
) -> DataFrame:
    shared_keys = scratch.store(
        texts.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    entries = _bucket_by_length(
        scratch.store(texts.join(shared_keys, "key", "left_semi").distinct())
    )

    finalized_entries = []
    while not (
        oversized := scratch.store(_find_oversized_buckets(entries, max_bucket_size))
    ).isEmpty():
        finalized_entries.append(entries.join(oversized, "bucket", "left_anti"))
        entries = _split_buckets(
            ensure_min_partitions(
                scratch.store(entries.join(oversized, "bucket", "left_semi"))
            )
        )
    # Prevent a broadcast join: the planner's size estimate ignores the fan-out per string.
    entries = union_all([*finalized_entries, entries]).hint("merge")

    shorter = entries.filter("original").select("key", "bucket", col("text").alias("a"))
    longer = entries.select("key", "bucket", col("text").alias("b"))
    return (
        shorter.join(longer, ["bucket", "key"])
        .filter((col("a") < col("b")) | (F.length("a") < F.length("b")))
        .select(
            "key",
            least("a", "b").alias("first"),
            greatest("a", "b").alias("second"),
            levenshtein("a", "b", MAX_EDITS).cast("bigint").alias("distance"),
        )
        .filter(col("distance") > 0)
        .distinct()
    )


def _bucket_by_length(texts: DataFrame) -> DataFrame:
    """Assign each string of length n to its key's buckets for lengths n, n - 1 and n - 2."""
    length_diff = col("growth")
    return texts.withColumn(
        "growth", explode(lit([*range(MAX_EDITS + 1)]))
    ).withColumns(
        {
            "bucket": xxhash64("key", F.length("text") - length_diff),
            "rest": col("text"),
            "original": length_diff == 0,
        }
    )


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets with more than `max_bucket_size` `original` entries.

    Entries with at most two unmatched characters are not counted: they all match each other, so
    splitting would not prune any pairs.
    """
    splittable = entries.filter(col("original") & (F.length("rest") > MAX_EDITS))
    return (
        splittable.groupBy("bucket")
        .count()
        .filter(col("count") > max_bucket_size)
        .select("bucket")
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per possible placement of two edits in its `rest`."""
    i, j, shift, length_diff, length = map(col, ("i", "j", "shift", "growth", "length"))

    def get_offset(segment_index: Column) -> Column:
        return (segment_index * (length - length_diff) / 4).cast("int")

    boundaries = [
        lit(0),
        get_offset(i),
        get_offset(i + 1) + shift,
        get_offset(j) + shift,
        get_offset(j + 1) + length_diff,
        length,
    ]
    prefix, first_edited, middle, second_edited, suffix = (
        col("rest").substr(start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    )
    positions_sql = ", ".join(
        "struct({} AS i, {} AS j, {} AS shift)".format(*position)
        for position in _EDIT_POSITIONS
    )
    return (
        entries.withColumn("length", F.length("rest"))
        .select("*", inline(expr(f"array({positions_sql})")))
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= MAX_EDITS)
        .filter((boundaries[1] <= boundaries[2]) & (boundaries[3] <= boundaries[4]))
        .withColumns(
            {
                "bucket": xxhash64("bucket", i, j, prefix, middle, suffix),
                "rest": concat(first_edited, second_edited),
                "original": col("original") & (shift == 0),
            }
        )
        .select(entries.columns)
    )
