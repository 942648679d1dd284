"""Near-duplicate clustering with an n-gram Jaccard similarity self-join.

Documents with identical shingles are collapsed into one weighted set. Chosen Path search generates
candidate groups from the set sketches, so only the candidates' texts are read a second time. Links
are verified and counted on the full shingle sets, and the connected components form the classes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
)

from firmscope.llm import arrays
from firmscope.llm.chosen_path import (
    SearchConfig,
    find_candidate_groups,
    compute_sketches,
)
from firmscope.llm.columns import document_key, threshold_as_fraction
from firmscope.llm.set_links import assign_cells, count_links
from firmscope.operators.graphs import connected_components
from firmscope.sources.scratch import Workspace, materialized, workspace

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    bucket_size: int = 128,
    block_size: int = 512,
) -> DataFrame:
    """Return `doc`, `doc_id`, `class_id`, `class_size`, `n_links` and `kept` for each document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `threshold`. Shingles are `shingle_words` consecutive words, ASCII-lowercased and compared by
    64-bit hash; a shorter text is a single shingle. There are no false positives. A pair exactly at
    the threshold is found with probability at least `recall`, more similar pairs with higher
    probability, and identical sets always.

    A class is a connected component of the links. Its `class_id` is its lowest id (nulls first),
    and that document is `kept`; ties between different texts with that id are broken by hash.
    `n_links` is the number of other rows linked to a row, including exact duplicates and repeated
    rows. A text that is null, empty or has no words has no links and forms a singleton class. Long
    texts are not truncated. Other columns are ignored, and empty input returns no rows.

    Buckets of up to `bucket_size` sets are searched by brute force, and each task compares two
    blocks of about `block_size` sets.
    """
    exact_threshold = threshold_as_fraction(threshold)
    arrays.use_small_batches(docs.sparkSession)
    docs = docs.select(document_key(), "text")
    key_type = docs.schema["doc"].dataType.simpleString()
    with workspace(docs.sparkSession, "jaccard") as scratch:
        schema = f"doc {key_type}, digest binary, signature binary, bits array<long>"
        sketches = scratch.store(
            docs.mapInArrow(partial(_sketch_batches, shingle_words), schema)
        )
        sets, set_count = scratch.counted(_deduplicate_sets(sketches))

        config = SearchConfig(set_count, threshold, recall, bucket_size)
        groups = scratch.store(
            find_candidate_groups(
                sets.select("set", "signature", "bits"), config, scratch
            )
        )
        candidates = assign_cells(groups).join(
            sets.select("set", "doc", "weight"), "set"
        )
        members = scratch.store(
            _with_shingles(docs.join(scratch.lookup(candidates), "doc"), shingle_words)
        )
        link_counts = scratch.store(
            count_links(members, groups, exact_threshold, block_size, scratch)
        )

        canonical_doc = coalesce("first", "doc")
        return materialized(
            sketches.join(
                scratch.lookup(_build_classes(sets, link_counts, scratch)),
                "digest",
                "left",
            ).select(
                "doc",
                "doc.doc_id",
                canonical_doc["doc_id"].alias("class_id"),
                coalesce("class_size", lit(1)).alias("class_size"),
                coalesce("n_links", lit(0)).alias("n_links"),
                (canonical_doc == col("doc")).alias("kept"),
            )
        )


def _shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted, distinct shingle hashes and their offsets, one chunk at a time."""
    for data, byte_offsets in arrays.iter_text_chunks(texts):
        starts, ends = arrays.token_spans(arrays.WORD_BYTES[data])
        word_hashes = arrays.span_hashes(_LOWER_CASE[data], starts, ends)
        shingles, offsets = arrays.ngram_hashes(
            word_hashes, np.searchsorted(starts, byte_offsets), width
        )
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        is_first = arrays.first_occurrence_mask(
            shingles
        ) | arrays.first_occurrence_mask(arrays.offsets_to_segment_ids(offsets))
        yield shingles[is_first], arrays.sizes_to_offsets(is_first)[offsets]


def _sketch_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for shingles, offsets in _shingle_sets(batch["text"], width):
            sets = np.split(shingles, offsets[1:-1])
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ]
            key_columns = {
                "doc": batch["doc"].slice(row_offset, len(sets)),
                "digest": pa.array(digests, "binary"),
            }
            yield pa.record_batch(key_columns | compute_sketches(shingles, offsets))
            row_offset += len(sets)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return distinct sets with their lowest `doc`, row count (`weight`) and id in digest order."""
    sketch_aggs = (any_value(column).alias(column) for column in ("signature", "bits"))
    return (
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"), count("*").alias("weight"), *sketch_aggs)
        .sortWithinPartitions("digest")
        .withColumn("set", monotonically_increasing_id())
    )


def _with_shingles(members: DataFrame, width: int) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            for hashes, offsets in _shingle_sets(texts, width)
        )

    deduplicated = members.select("set", "cell", "weight", "text").distinct()
    return deduplicated.select(
        "set", "cell", "weight", compute_shingles("text").alias("shingles")
    )


def _build_classes(
    sets: DataFrame, link_counts: DataFrame, scratch: Workspace
) -> DataFrame:
    """Return the canonical document (`first`), class size and link count per linked `digest`."""
    edges = link_counts.select(col("set").alias("source"), col("root").alias("target"))
    components = connected_components(edges, scratch.new_path()).toDF(
        "set", "component"
    )
    linked = (
        link_counts.groupBy("set")
        .agg(F.sum("links").alias("links"))
        .join(components, "set")
    )
    members = scratch.store(
        sets.select("set", "digest", "doc", "weight")
        .join(linked, "set", "left")
        .withColumn("component", coalesce("component", "set"))
        .withColumn("n_links", coalesce("links", lit(0)) + col("weight") - 1)
        .filter(col("n_links") > 0)
    )
    classes = members.groupBy("component").agg(
        F.min("doc").alias("first"), F.sum("weight").alias("class_size")
    )
    joined = members.join(scratch.lookup(classes), "component")
    return joined.select("digest", "first", "class_size", "n_links")
