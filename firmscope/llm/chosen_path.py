"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a signature of 128 MinHash values. A bucket is split by sampling
1 / threshold signature positions on average and assigning sets with the same value at a position to
the same child bucket. A pair at the threshold therefore shares one path on average, while the
collision probability of a less similar pair decays quickly. Small buckets are searched by comparing
all pairs of signatures. A large bucket of mostly similar sets would never become small, so it is
emitted as a single candidate group.

The recursion is repeated as many times as the target recall requires, and all repetitions run in
the same Spark jobs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from firmscope.frames import explode_range, union_all
from firmscope.llm import arrays
from firmscope.llm.columns import deterministic_uniform
from firmscope.sources.scratch import Workspace

SIGNATURE_LENGTH = 128

_PERMUTATIONS = (
    arrays.mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
# A large bucket is dense if its mean similarity is at least this fraction of the threshold.
_DENSITY_THRESHOLD = 0.9
_MAX_BROADCAST_PATHS = 2_000_000


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> dict[str, list]:
    """Compute the 16-bit MinHash `signature` and 1-bit sketch (`bits`) of each set of hashes."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    hashes32 = hashes.astype(np.uint32)
    minhashes = np.zeros((len(non_empty), SIGNATURE_LENGTH), np.uint16)
    minhashes[non_empty] = np.transpose(
        [np.minimum.reduceat(hashes32 * p, starts) for p in _PERMUTATIONS]
    )
    bits = np.packbits(minhashes & 16 > 0, axis=1).view(np.int64)
    return {"signature": [row.tobytes() for row in minhashes], "bits": bits.tolist()}


@dataclass(frozen=True)
class SearchConfig:
    """Parameters to find a pair at `threshold` with probability `recall` among `sets` sets."""

    sets: int
    threshold: float
    recall: float
    bucket_size: int

    def __post_init__(self) -> None:
        if not 0 < self.recall < 1:
            raise ValueError(f"the target recall lies in (0, 1), not at {self.recall}")

    @property
    def stride(self) -> int:
        """Number of splits between shuffles: 1, or up to 4 if the path fan-out stays within 4x."""
        return max(n for n in range(1, 5) if n == 1 or self.threshold**n >= 1 / 4)

    @property
    def depth(self) -> int:
        """Number of splits needed to reach `bucket_size`, assuming each split halves a bucket."""
        halvings = math.log2(max(self.sets / self.bucket_size, 2))
        return self.stride * math.ceil(halvings / self.stride)

    @property
    def least_agreement(self) -> int:
        """Minimum MinHash matches for a candidate pair. Uses 5% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 20)
        )

    @property
    def runs(self) -> int:
        """Minimum repetitions to reach the target recall, even if a pair's buckets stay large."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        num_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_collision = 1.0
        for _ in range(self.depth):
            p_miss = 1 - p_collision * match_counts / SIGNATURE_LENGTH
            p_collision = 1 - p_miss**num_children * (
                1 - p_extra_child + p_extra_child * p_miss
            )
        match_probs = self._agreements() * (match_counts >= self.least_agreement)
        return next(
            n
            for n in count(1)
            if match_probs @ (1 - (1 - p_collision) ** n) >= self.recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the MinHash match count for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(SIGNATURE_LENGTH, k)
                * p**k
                * (1 - p) ** (SIGNATURE_LENGTH - k)
                for k in range(SIGNATURE_LENGTH + 1)
            ]
        )


def find_candidate_groups(
    sets_df: DataFrame, config: SearchConfig, scratch: Workspace
) -> DataFrame:
    """Return (`leader`, `set`) rows in which similar sets share a leader with high probability.

    `sets_df` must have a unique numeric `set` id and the columns from `compute_sketches`. Groups are
    listed by member rather than by pair, so the output size stays proportional to the input.
    """
    small_bucket_dfs, unsplit_dfs = [], []
    frontier_df = sets_df.withColumn(
        "path", explode_range(lit(config.runs).cast("long"))
    )
    for _ in range(0, config.depth, config.stride):
        members_df = _extend_paths(frontier_df, config)
        sizes_df = members_df.groupBy("path").count().filter(col("count") > 1)
        is_small = col("count") <= config.bucket_size
        members_df, large_row_count = scratch.measured(
            members_df.join(scratch.lookup(sizes_df, _MAX_BROADCAST_PATHS), "path"),
            count_if(~is_small),
        )
        small_bucket_dfs.append(members_df.filter(is_small))
        if not large_row_count:
            break
        large_df = _with_density(members_df.filter(~is_small), sets_df, config, scratch)
        large_df, sparse_row_count = scratch.measured(large_df, count_if(~col("dense")))
        unsplit_dfs.append(large_df.filter("dense"))
        if not sparse_row_count:
            break
        frontier_df = large_df.filter(~col("dense")).join(sets_df, "set")
    else:
        unsplit_dfs.append(frontier_df)
    group_dfs = [
        _brute_force_buckets(union_all(small_bucket_dfs), sets_df, config),
        *unsplit_dfs,
    ]
    return union_all(df.select("leader", "set") for df in group_dfs).distinct()


def _extend_paths(members_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Extend each set's paths by one stride. The sampled positions depend only on the path."""
    for _ in range(config.stride):
        num_children = floor(deterministic_uniform("path") + 1 / config.threshold)
        child_hash = xxhash64("path", "child")
        minhash = substring(
            "signature",
            (2 * pmod(child_hash, SIGNATURE_LENGTH) + 1).cast("int"),
            lit(2),
        )
        members_df = members_df.select(
            "set", "signature", "path", explode_range(num_children).alias("child")
        )
        members_df = members_df.withColumn("path", xxhash64(child_hash, minhash))
    return members_df.select("path", "set")


def _with_density(
    members_df: DataFrame, sets_df: DataFrame, config: SearchConfig, scratch: Workspace
) -> DataFrame:
    """Add each bucket's `leader` and a `dense` flag based on mean similarity to a random pivot."""
    members_df = scratch.store(
        members_df.select("path", "set").join(sets_df.select("set", "bits"), "set")
    )
    pivots_df = members_df.groupBy("path").agg(
        F.min("set").alias("leader"),
        min_by("bits", xxhash64("path", "set")).alias("pivot"),
    )
    hamming_distance = sum(
        bit_count(get("bits", k).bitwiseXOR(get("pivot", k)))
        for k in range(SIGNATURE_LENGTH // 64)
    )
    # Double the distance, since half of the differing MinHash values share their bit by chance.
    mean_similarity = 1 - 2 * avg(hamming_distance) / SIGNATURE_LENGTH
    density_df = (
        members_df.join(scratch.lookup(pivots_df), "path")
        .groupBy("path", "leader")
        .agg((mean_similarity >= _DENSITY_THRESHOLD * config.threshold).alias("dense"))
    )
    return members_df.drop("bits").join(scratch.lookup(density_df), "path")


def _brute_force_buckets(
    members_df: DataFrame, sets_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Find candidate groups in small buckets, deduplicating buckets with identical members first."""
    buckets_df = members_df.groupBy("path").agg(
        sort_array(collect_list("set")).alias("sets")
    )
    return (
        buckets_df.groupBy("sets")
        .agg(F.min("path").alias("path"))
        .select("path", explode("sets").alias("set"))
        .join(sets_df, "set")
        .groupBy("path")
        .agg(sort_array(collect_list(struct("set", "signature"))).alias("bucket"))
        .mapInArrow(
            partial(_search_buckets, config.least_agreement), "leader long, set long"
        )
    )


def _search_buckets(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        set_ids, signatures = batch["bucket"].flatten().flatten()
        minhashes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
            -1, SIGNATURE_LENGTH
        )
        offsets = arrays.sizes_to_offsets(batch["bucket"].value_lengths().to_numpy())
        leaders = np.empty(len(set_ids), np.int64)
        for start, end in zip(offsets, offsets[1:]):
            match_counts = (minhashes[start:end, None] == minhashes[start:end]).sum(
                axis=2
            )
            leaders[start:end] = start + label_components(match_counts >= least)
        has_match = np.bincount(leaders)[leaders] > 1
        yield pa.record_batch({"leader": set_ids.take(leaders), "set": set_ids}).filter(
            has_match
        )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
