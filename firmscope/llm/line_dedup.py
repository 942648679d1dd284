"""Exact and near-duplicate line removal using an exact set-similarity join.

Implements PPJoin (Xiao, Wang, Lin and Yu, 2008) with DataFrame functions only: each line's tokens
are sorted by ascending frequency, lines are joined on their prefix tokens, the length and
positional filters prune the candidate pairs, and the rest are verified by exact Jaccard similarity.

Two lossless prefilters run first to avoid shuffling the full token sets of most lines. Lines with
identical token sets are deduplicated to their first occurrence. Then, because the prefix filter
holds under any token ordering, lines whose hash-ordered prefix has too many unshared tokens are
pruned, since they cannot match.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from firmscope.frames import broadcast_if_small, add_pushdown_barrier
from firmscope.llm.columns import (
    document_key,
    threshold_as_fraction,
    shingle_hashes,
    deterministic_uniform,
    words,
)
from firmscope.session import changed_settings
from firmscope.sources.scratch import Workspace, measured, workspace

# 64-bit token hashes are smaller than other join keys, so they get a higher broadcast row limit.
_MAX_BROADCAST_TOKENS = 2_000_000
# The join runs in waves. The first indexes about _FIRST_WAVE lines per token, and each later wave
# grows by a factor of _WAVE_GROWTH.
_FIRST_WAVE, _WAVE_GROWTH = 4, 16
# Each token added to the prefixes raises the required overlap by one. With a 25% extension,
# boilerplate phrases and random collisions are not enough to make a line of any length a candidate.
_PREFILTER_EXTENSION = 0.25
# For broadcast size estimates: this many line numbers take about as much space as one key.
_LINES_PER_KEY = 16
# Every step is materialized, so shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, token_words: int = 5
) -> DataFrame:
    """Remove the lines of each document that match an earlier line anywhere in the corpus.

    Text is split on line feeds, and lines are ordered by `doc_id` and line number. Different texts
    with the same id are ordered by text hash. A line's tokens are the 64-bit hashes of its shingles
    of `token_words` lowercased words; a shorter line is a single shingle. Two lines match if the
    Jaccard similarity of their token sets is at least `threshold`. An earlier line counts as a
    match even if it is itself removed.

    Returns `doc_id`, the remaining `text`, the original `n_lines`, and zero-based `removed_lines`.
    Lines without words are always kept. A null text stays null and has no lines, while an empty
    text is one line without words. Long lines are not truncated. Null ids sort first. Duplicate
    rows are treated as one document and get the same result. Other columns are not read, and empty
    input returns no rows.
    """
    threshold = threshold_as_fraction(threshold)
    docs = docs.select(document_key(), split("text", "\n").alias("lines"))
    lines = docs.select("doc", posexplode_outer("lines").alias("line", "text")).select(
        struct("doc.doc_id", "doc.text_hash", "line").alias("place"), "text"
    )
    spark = docs.sparkSession
    with workspace(spark, "lines") as work, changed_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        exact_duplicates, candidates = _prefilter_lines(
            _token_sets(lines, token_words), threshold, work
        )
        sets = _token_sets(
            lines.join(candidates, "place", "left_semi").distinct(), token_words
        )
        sets = work.store(sets.withColumn("set", monotonically_increasing_id()))
        removed_by_doc, estimated_size = measured(
            exact_duplicates.unionByName(_find_duplicate_lines(sets, threshold, work))
            .groupBy(struct("place.doc_id", "place.text_hash").alias("doc"))
            .agg(sort_array(collect_set("place.line")).alias("removed_lines")),
            F.sum(1 + F.size("removed_lines") / _LINES_PER_KEY),
        )

    removed_indices = coalesce("removed_lines", array().cast("array<int>"))
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), removed_indices
    )
    joined = docs.join(
        broadcast_if_small(removed_by_doc, estimated_size or 0), "doc", "left"
    )
    return joined.select(
        "doc.doc_id",
        array_join(transform(retained_indices, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        removed_indices.alias("removed_lines"),
    )


def _token_sets(lines: DataFrame, token_words: int) -> DataFrame:
    """Return the line key (`place`) and distinct `tokens` of each line that contains words."""
    tokenized = add_pushdown_barrier(
        lines.select("place", words(lower("text")).alias("words")), "words"
    )
    tokens = shingle_hashes(col("words"), token_words).alias("tokens")
    # Higher-order functions are interpreted (no codegen), so isolate them from downstream steps.
    hashed = add_pushdown_barrier(
        tokenized.filter(F.size("words") > 0).select("place", tokens), "tokens"
    )
    return hashed.withColumn("tokens", array_distinct("tokens"))


def _prefix_length(size: Column, threshold: Fraction) -> Column:
    """Return the prefix length: the maximum number of tokens a matching set can lack, plus one."""
    max_distance = 1 - threshold
    return (
        floor(size.cast("long") * max_distance.numerator / max_distance.denominator) + 1
    ).cast("int")


def _prefilter_lines(
    sets: DataFrame, threshold: Fraction, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the line keys of exact token-set duplicates and of near-duplicate candidates."""
    prefix_length = _prefix_length(F.size("tokens"), threshold)
    extended_length = prefix_length + ceil(prefix_length * _PREFILTER_EXTENSION).cast(
        "int"
    )
    sketches = sets.withColumn("tokens", sort_array("tokens")).select(
        "place",
        prefix_length.alias("prefix"),
        xxhash64("tokens").alias("digest"),
        F.slice("tokens", 1, extended_length).alias("lowest"),
    )
    sketches = work.store(sketches).withColumn("least", get("lowest", 0))

    dedup_keys = ["digest", "least"]
    duplicate_groups = work.lookup(
        sketches.groupBy(dedup_keys)
        .agg(F.min("place").alias("first"), F.count("*").alias("count"))
        .filter(col("count") > 1)
    )
    joined = sketches.join(duplicate_groups, dedup_keys, "left")
    is_duplicate = coalesce(col("place") > col("first"), lit(False))

    min_overlap = (F.size("lowest") - col("prefix") + 1).alias("needed")
    prefixes = joined.filter(~is_duplicate).select(
        "place", min_overlap, explode("lowest").alias("token")
    )
    shared_tokens = (
        prefixes.groupBy("token").count().filter(col("count") > 1).select("token")
    )
    candidates = (
        prefixes.join(
            work.lookup(shared_tokens, _MAX_BROADCAST_TOKENS), "token", "left_semi"
        )
        .groupBy("place", "needed")
        .count()
        .filter(col("count") >= col("needed"))
    )
    return joined.filter(is_duplicate).select("place"), work.lookup(
        candidates.select("place")
    )


def _rare_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each line's prefix tokens under ascending frequency order.

    `left` is the number of tokens remaining in the line, including the current one. Tokens unique
    to one line sort first and cannot join, so they are dropped. The shuffle uses the surrogate key
    `set`, which is smaller than the `place` struct and faster to sort.
    """
    size = F.size("tokens").cast("long").alias("size")
    tokens = sets.select("set", size, explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("set").orderBy(desc("count"), desc("token"))
    scaled_rank = greatest(
        deterministic_uniform("place") * col("count") / _FIRST_WAVE, lit(1.0)
    )
    return (
        tokens.join(frequencies, "token")
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(col("size") - col("left") < _prefix_length(col("size"), threshold))
        .join(sets.select("set", "place"), "set")
        .withColumn("wave", ceil(log(float(_WAVE_GROWTH), scaled_rank)))
        .drop("set", "count")
    )


def _find_duplicate_lines(
    sets: DataFrame, threshold: Fraction, work: Workspace
) -> DataFrame:
    """Return the keys of lines that match an earlier line.

    One match is enough to mark a duplicate, so each token's lines are joined in waves of increasing
    size, likely originals first, and only unmatched lines probe the next wave. Given a million
    variants of one line, nearly all exit after a few comparisons, while a line with no match is
    still compared against every candidate.
    """
    prefixes, waves = work.measured(
        _rare_prefixes(sets, threshold), collect_set("wave")
    )
    duplicates = sets.select("place").limit(0)
    for wave in sorted({0, *waves}):
        index = prefixes.filter(col("wave") == wave).drop("wave")
        if wave == 0:
            index = index.unionByName(
                _likely_originals(prefixes.filter(col("wave") > 0))
            )
        unmatched = prefixes.join(duplicates, "place", "left_anti")
        pairs, count = work.counted(_candidate_pairs(unmatched, index, threshold))
        if count:
            duplicates = duplicates.unionByName(
                work.store(_verified(pairs, count, sets, threshold))
            )
    return duplicates


def _likely_originals(prefixes: DataFrame) -> DataFrame:
    """Return each token's earliest line and the line where its prefix position is lowest."""
    entry = struct("place", "size", "left")
    position = col("size") - col("left")
    entries = array(F.min(entry), min_by(entry, struct(position, "place")))
    entries_by_token = prefixes.groupBy("token").agg(
        array_distinct(entries).alias("entries")
    )
    return entries_by_token.select("token", inline("entries"))


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    min_ratio = threshold / (1 + threshold)
    return (
        overlap.cast("long") * min_ratio.denominator
        >= total_size.cast("long") * min_ratio.numerator
    )


def _candidate_pairs(
    probes: DataFrame, index: DataFrame, threshold: Fraction
) -> DataFrame:
    rename_map = {"place": "earlier", "size": "earlier_size", "left": "earlier_left"}
    min_size = least("size", "earlier_size")
    max_size = greatest("size", "earlier_size")
    length_filter = min_size * threshold.denominator >= max_size * threshold.numerator
    positional_filter = _meets_threshold(
        least("left", "earlier_left"), min_size + max_size, threshold
    )
    return (
        probes.join(index.withColumnsRenamed(rename_map), "token")
        .filter(length_filter & positional_filter & (col("earlier") < col("place")))
        .select("place", "earlier")
        .distinct()
    )


def _verified(
    pairs: DataFrame, count: int, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify the `count` candidate pairs and return the key of the later line in each match."""

    def lookup_tokens(side: str) -> DataFrame:
        line_keys = broadcast_if_small(pairs.select(side), count)
        return (
            sets.drop("set")
            .toDF(side, f"{side}_tokens")
            .join(line_keys, side, "left_semi")
        )

    overlap = F.size(array_intersect("place_tokens", "earlier_tokens"))
    return (
        pairs.join(lookup_tokens("earlier"), "earlier")
        .join(lookup_tokens("place"), "place")
        .filter(
            _meets_threshold(
                overlap, F.size("place_tokens") + F.size("earlier_tokens"), threshold
            )
        )
        .select("place")
        .distinct()
    )
