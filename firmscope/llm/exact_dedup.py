"""Incremental exact deduplication against immutable snapshots, prefiltered by binary fuse filters.

Each ingested batch writes a snapshot of its previously unseen texts:

    NAME-SHARDS/texts/     digest, normalised text and canonical id; one hash bucket per digest
    NAME-SHARDS/filters/   one static filter per digest shard, written last

Incoming digests are probed against every snapshot's filters. Only the positives are joined with
their buckets and compared byte for byte. Digests duplicated within the batch are grouped
separately, also by exact text. All other texts are guaranteed to be new and need no comparison.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2, pmod, sha2, struct, xxhash64

from firmscope.frames import explode_range, create_literal_df, union_all
from firmscope.llm.columns import ascii_lower, text_or_empty
from firmscope.llm.fuse_filter import FuseFilter, build_filter
from firmscope.session import shuffle_partitions
from firmscope.sources import files
from firmscope.sources.scratch import Workspace, materialized, workspace
from firmscope.sources.tables import SUCCESS_MARKER

_TEXTS_SCHEMA = "digest string, body string, keep_id long"
_FILTERS_SCHEMA = "shard long, seed long, segment_length long, fingerprints binary"
# Maximum filters loaded per task: one per snapshot for a single shard, at about a byte per key.
_FILTERS_PER_TASK = 32


def sha256(body: Column) -> Column:
    return sha2(body, 256)


@dataclass(frozen=True)
class SnapshotStore:
    """A shared directory of snapshots that supports a single writer at a time.

    Each task handles up to roughly `shard_keys` digests. `digest` only selects candidates: texts
    are compared byte for byte, after ASCII lowercasing and replacing null with the empty string.
    """

    spark: SparkSession
    folder: str
    shard_keys: int = 1_000_000
    digest: Callable[[Column], Column] = sha256

    def snapshots(self) -> list[str]:
        """List committed snapshots, ignoring partial output from interrupted jobs."""
        marker = f"/filters/{SUCCESS_MARKER}"
        return [
            path.removesuffix(marker)
            for path in files.glob(self.spark, f"{self.folder}/*{marker}")
        ]

    def ingest(self, batch: DataFrame, path: str | None = None) -> DataFrame:
        """Ingest a batch and return `doc_id`, `digest` and `keep_id` for each row.

        The result is materialized at `path`, or in a new directory by default. A text already in a
        snapshot keeps its stored id; a new text gets its highest id in the batch. Ingestion is
        idempotent: repeating a batch returns the same result and adds no snapshot.
        """
        normalized = batch.select(
            col("doc_id").cast("long"), ascii_lower(text_or_empty()).alias("body")
        )
        with workspace(self.spark, "ingest") as scratch:
            staged, row_count = scratch.counted(
                normalized.withColumn("digest", self.digest(col("body")))
            )
            digests = scratch.store(staged.groupBy("digest").count())
            positives = scratch.lookup(self._screened(digests, row_count))
            duplicate_digests = digests.filter(col("count") > 1).select("digest")
            candidate_digests = scratch.lookup(positives.union(duplicate_digests))

            candidates = staged.join(candidate_digests, "digest", "left_semi")
            verified, new_texts = self._checked(candidates, positives, scratch)
            unique_docs = staged.join(
                candidate_digests, "digest", "left_anti"
            ).withColumn("keep_id", col("doc_id"))
            result = union_all([unique_docs, verified]).select(
                "doc_id", "digest", "keep_id"
            )
            result = materialized(result, path)
            self._add_snapshot(union_all([unique_docs, new_texts]), row_count)
            return result

    def _screened(self, digests: DataFrame, row_count: int) -> DataFrame:
        """Return the digests that test positive in at least one snapshot's filter.

        Snapshots with the same shard count share a single shuffle of the digests.
        """
        key = xxhash64("digest")
        positives = [digests.select("digest").limit(0)]
        for num_shards, snapshots in _group_by_shard_count(self.snapshots()):
            # If the batch is much larger than the snapshot, split shards and replicate filters.
            num_splits = row_count // (num_shards * self.shard_keys) + 1
            paths = [f"{snapshot}/filters" for snapshot in snapshots]
            filters = self.spark.read.schema(_FILTERS_SCHEMA).parquet(*paths)
            filters = filters.withColumn(
                "part", explode_range(lit(num_splits).cast("long"))
            )
            keys = digests.select(
                "digest",
                key.alias("key"),
                pmod(key, num_shards).alias("shard"),
                pmod(xxhash64(key), num_splits).alias("part"),
            )
            cogrouped = keys.groupBy("shard", "part").cogroup(
                filters.groupBy("shard", "part")
            )
            positives.append(cogrouped.applyInArrow(_prefilter_shard, "digest string"))
        return union_all(positives)

    def _checked(
        self, candidates: DataFrame, positives: DataFrame, scratch: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidates with `keep_id` set by exact match, and the new texts among them."""
        join_keys = ["digest", "body"]
        paths = [f"{snapshot}/texts" for snapshot in self.snapshots()]
        stored = (
            self.spark.read.schema(_TEXTS_SCHEMA).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], _TEXTS_SCHEMA)
        )
        buckets = stored.join(positives, "digest", "left_semi").withColumn(
            "known", lit(True)
        )
        groups = scratch.store(
            candidates.groupBy(join_keys)
            .agg(F.max("doc_id").alias("largest"))
            .join(buckets, join_keys, "left")
            .withColumn("keep_id", nvl2("known", "keep_id", "largest"))
        )
        # Both sides are materialized, so AQE can split a skewed group of duplicates.
        return candidates.join(groups, join_keys), groups.filter(col("known").isNull())

    def _add_snapshot(self, texts: DataFrame, max_rows: int) -> None:
        if texts.isEmpty():
            return
        min_shards = max(
            max_rows // self.shard_keys + 1, shuffle_partitions(self.spark)
        )
        # Round up to a power of two so that similarly sized batches get the same shard count.
        num_shards = 1 << (min_shards - 1).bit_length()
        snapshot = f"{self.folder}/{uuid.uuid4().hex}-{num_shards}"
        texts = materialized(
            texts.select("digest", "body", "keep_id"), f"{snapshot}/texts"
        )
        keys = texts.select(xxhash64("digest").alias("key"))
        filters = keys.groupBy(pmod("key", num_shards)).applyInArrow(
            _build_shard, _FILTERS_SCHEMA
        )
        writer = filters.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{snapshot}/filters")


def _group_by_shard_count(
    snapshots: list[str],
) -> Iterator[tuple[int, tuple[str, ...]]]:
    """Yield `(shard count, snapshots)` groups of at most `_FILTERS_PER_TASK` snapshots."""

    def parse_shard_count(snapshot: str) -> int:
        return int(snapshot.rpartition("-")[2])

    for num_shards, group in groupby(
        sorted(snapshots, key=parse_shard_count), parse_shard_count
    ):
        for chunk in batched(group, _FILTERS_PER_TASK):
            yield num_shards, chunk


def _build_shard(shard: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
    fuse_filter = build_filter(keys["key"].to_numpy())
    return pa.Table.from_pylist([{"shard": shard[0].as_py(), **asdict(fuse_filter)}])


def _prefilter_shard(keys: pa.Table, filters: pa.Table) -> pa.Table:
    digests = keys.select(["digest"])
    if not len(keys) or not len(filters):
        return digests.slice(0, 0)
    probe_keys = keys["key"].to_numpy()
    is_positive = np.zeros(len(keys), bool)
    for filter_row in filters.select(
        ["seed", "segment_length", "fingerprints"]
    ).to_pylist():
        is_positive |= FuseFilter(**filter_row).may_contain(probe_keys)
    return digests.filter(is_positive)


def group_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 `digest` for each document.

    Texts that differ only in ASCII case are duplicates, and the highest id is kept. The corpus is
    ingested in `batches` descending id ranges, so only one range is staged at a time.

    Texts are compared in full, with null treated as empty. Null ids sort lowest. Duplicate rows
    count towards the group size and get the same result. Other columns are ignored, and empty
    input returns no rows.
    """
    quantiles = [i / batches for i in range(1, batches)]
    bounds = sorted(
        {int(bound) for bound in docs.approxQuantile("doc_id", quantiles, 0.01)},
        reverse=True,
    )
    doc_id = col("doc_id")
    above_bounds = [
        lit(False),
        *(doc_id.isNotNull() & (doc_id > bound) for bound in bounds),
        lit(True),
    ]
    with workspace(docs.sparkSession, "copies") as scratch:
        store = SnapshotStore(docs.sparkSession, scratch.new_path())
        assignments = union_all(
            store.ingest(docs.filter(above_lower & ~above_upper), scratch.new_path())
            for above_upper, above_lower in pairwise(above_bounds)
        ).select("doc_id", struct("digest", "keep_id").alias("group"))
        group_sizes = scratch.lookup(
            assignments.groupBy("group").count().filter(col("count") > 1)
        )
        return materialized(
            assignments.join(group_sizes, "group", "left").select(
                "doc_id",
                "group.keep_id",
                coalesce("count", lit(1)).alias("group_size"),
                doc_id.eqNullSafe(col("group.keep_id")).alias("kept"),
                "group.digest",
            )
        )
