"""Benchmark decontamination as a prefix-filtered containment join, using only DataFrame functions.

Each benchmark item is split into word windows, and each window into shingles. A document that
contains a window contains all of its shingles, so the prefix filter only needs to join on one: the
shingle with the lowest corpus frequency. Its offset in the window gives a candidate start position,
length and positional filters drop out-of-bounds candidates, and the remaining spans are verified
against the windows by exact text comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from firmscope.frames import broadcast_if_small, add_pushdown_barrier
from firmscope.llm.columns import (
    ascii_lower,
    document_key,
    shingle_hashes,
    text_or_empty,
    words,
)
from firmscope.sources.scratch import Workspace, materialized, workspace

_SPANS_TYPE = "array<struct<start:int,end:int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    min_percent: int = 5,
) -> DataFrame:
    """Find each document's overlap with `benchmark`, which has columns `item_id` and `text`.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Matching is case-insensitive for ASCII only. The result has `doc`, `doc_id`, `n_words`, and:

    - `spans`: the matched windows, as zero-based, end-exclusive word ranges;
    - `n_hit`: the number of words covered by at least one span;
    - `item_ids`: the ids of the matched items, as sorted strings;
    - `contaminated`: whether `n_hit` is nonzero and at least `min_percent` percent of `n_words`.

    Null and empty texts have no words and never match; long texts are not truncated. Rows sharing
    an `item_id` form one item, and a null `item_id` becomes the empty string. Document ids may be
    null or duplicated; each row is evaluated on its own text. Other columns are ignored. An empty
    benchmark flags no documents, and an empty `docs` returns no rows.
    """
    docs = docs.select(document_key(), text_or_empty().alias("text"))
    with workspace(docs.sparkSession, "decontamination") as scratch:
        windows, widths = scratch.measured(
            _build_windows(benchmark, window_words),
            collect_set(least(size("words"), lit(shingle_words))),
        )
        candidates = _find_candidate_spans(
            docs, windows, sorted(widths) or [shingle_words], scratch
        )
        matches = materialized(_verified(docs, candidates, windows, scratch))

    n_hit = coalesce("n_hit", lit(0))
    word_counts = docs.select(
        "doc", size(words(col("text"))).cast("long").alias("n_words")
    )
    return word_counts.join(matches, "doc", "left").select(
        "doc",
        "doc.doc_id",
        "n_words",
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        n_hit.alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _with_words(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("words", words(ascii_lower(col("text")))).drop("text")
    return add_pushdown_barrier(tokenized, "words")


def _slice_words(start: Column, end: Column) -> Column:
    """Return `words[start:end]`. Inside a lambda, `slice` would copy the whole array each time."""
    return transform(sequence(start, end - 1), lambda i: get("words", i))


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = _with_words(benchmark.select(item_id, "text")).filter(size("words") > 0)
    length = least(size("words"), lit(window_words))
    starts = sequence(lit(0), size("words") - length)
    windows = transform(starts, lambda start: _slice_words(start, start + length))
    return items.select("item_id", explode(windows).alias("words")).distinct()


def _find_candidate_spans(
    docs: DataFrame, windows: DataFrame, widths: list[int], scratch: Workspace
) -> DataFrame:
    """Return candidate `spans` per `doc`, located by joining on each window's rarest shingle."""
    window_shingles = windows.select(
        "words",
        posexplode(shingle_hashes(col("words"), widths[-1])).alias("offset", "shingle"),
    )
    # A window below the shingle width is one shingle, so shingle documents at its width too.
    shingles_by_width = array(
        *(shingle_hashes(col("words"), width) for width in widths)
    )
    matched_shingles = scratch.store(
        _with_words(docs)
        .select(
            "doc",
            size("words").alias("n_words"),
            explode(shingles_by_width).alias("shingles"),
        )
        .select(
            "doc", "n_words", posexplode_outer("shingles").alias("position", "shingle")
        )
        .join(
            scratch.lookup(window_shingles.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
    )

    frequency = coalesce("count", lit(0)).alias("frequency")
    prefixes = scratch.lookup(
        window_shingles.join(
            matched_shingles.groupBy("shingle").count(), "shingle", "left"
        )
        .groupBy("words")
        .agg(F.min(struct(frequency, "shingle", "offset")).alias("rarest"))
        .filter(col("rarest.frequency") > 0)
        .select("rarest.shingle", "rarest.offset", size("words").alias("length"))
        .distinct()
    )
    start = col("position") - col("offset")
    end = start + col("length")
    candidates, span_count = scratch.measured(
        matched_shingles.join(prefixes, "shingle")
        .filter((start >= 0) & (end <= col("n_words")))
        .groupBy("doc")
        .agg(
            collect_set(struct(start.alias("start"), end.alias("end"))).alias("spans")
        ),
        F.sum(size("spans")),
    )
    return broadcast_if_small(candidates, span_count or 0)


def _verified(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame, scratch: Workspace
) -> DataFrame:
    def with_passage(span: Column) -> Column:
        passage = array_join(_slice_words(span["start"], span["end"]), " ")
        return struct(span.alias("span"), passage.alias("passage"))

    passages = scratch.store(
        _with_words(docs.join(candidates, "doc")).select(
            "doc", inline(transform("spans", with_passage))
        )
    )
    benchmark_passages = windows.select(
        "item_id", array_join("words", " ").alias("passage")
    )
    spans = (
        passages.join(benchmark_passages, "passage", "left_semi")
        .groupBy("doc")
        .agg(sort_array(collect_set("span")).alias("spans"))
        .withColumn("n_hit", _span_union_length(col("spans")))
    )
    items = (
        passages.select("doc", "passage")
        .distinct()
        .join(benchmark_passages, "passage")
        .groupBy("doc")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return spans.join(items, "doc")


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of `spans`, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + added_length).alias("total"), max_end.alias("reach")
        )

    initial = struct(lit(0).cast("long").alias("total"), lit(0).alias("reach"))
    return aggregate(spans, initial, merge_span, lambda acc: acc["total"])
