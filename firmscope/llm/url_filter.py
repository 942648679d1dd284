"""URL allowlists and blocklists as a sort-merge range join using only built-in DataFrame functions.

Reversing a host's labels makes it a prefix of all its subdomains (`net.example.` is a prefix of
`net.example.blog.`), and keys that share a prefix form an interval. Pages and interval endpoints
are sorted together, and a sweep line tracks the stack of open intervals. The first sweep finds the
rule hosts matching each page; the second finds the longest matching rule path for each host.

The sorted keys are partitioned into ranges of similar size, so neither the rules nor the pages of
one host have to fit in a single task, and pages are never compared with non-matching rules.
"""

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    getbit,
    left,
    lit,
    nullif,
    regexp_extract,
    reverse,
    sequence,
    sort_array,
    split,
    stack,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from firmscope.llm.columns import ascii_lower, deterministic_uniform
from firmscope.session import shuffle_partitions
from firmscope.sources.scratch import materialized, workspace

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 20
_MAX_RANGES = 20_000
_BITS_PER_MASK = 62


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    fields = explode(lit([list(rule) for rule in rules]).cast("array<array<string>>"))
    df = spark.range(0, 1, 1, 1).select(fields.alias("rule"))
    return df.select(*(get("rule", i) for i in range(3))).toDF(
        "verdict", "host", "path"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify (`page_id`, `url`) rows, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    `rules` has `verdict`, `host` and `path`. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest match wins; ties go to the longer host, then to
    `block`. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#`; only its A-Z are lowercased.
    URLs may be any length. A null URL or one without `://` has an empty host and path. Rules with a
    null host or verdict are ignored, a null path is treated as empty, and rules are deduplicated.
    Page IDs may be null or duplicated. Other columns are not read, and either input may be empty.
    """
    url = coalesce("url", lit(""))
    pages = pages.select(
        struct("page_id", xxhash64("url").alias("url_hash")).alias("page"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    with workspace(pages.sparkSession, "urls") as ws:
        rules = ws.store(_normalize_rules(rules))
        host_matches = _with_matching_prefixes(
            pages.withColumn("key", _host_key()), rules.select("host_key")
        )
        path_probes = ws.store(
            host_matches.select(
                "page", "path", explode("stack").alias("host_key")
            ).select("page", _path_key().alias("key"))
        )
        path_matches = _with_matching_prefixes(path_probes, rules.select("path_key"))
        precedence = struct(F.length("rule"), F.length("host_key"), "rule", "verdict")
        best_matches = materialized(
            path_matches.select(
                "page", try_element_at("stack", lit(-1)).alias("path_key")
            )
            .join(rules, "path_key")
            .groupBy("page")
            .agg(F.max(precedence).alias("best"))
            .select("page", "best.rule", "best.verdict")
        )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return pages.join(best_matches, "page", "left").select(
        "page.page_id", "host", "path", "rule", verdict
    )


def _host_key() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _path_key() -> Column:
    """Join host key and path with `?`. No host contains it, so prefixes cannot span hosts."""
    return concat("host_key", lit("?"), "path")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.select("verdict", "host", coalesce("path", lit("")).alias("path"))
        .dropna()
        .groupBy(ascii_lower(col("host")).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("host_key", _host_key())
        .withColumns({"path_key": _path_key(), "rule": concat("host", "path")})
    )


def _with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` column listing the prefixes that match each probe's `key`, shortest first.

    Keys are sorted as hex strings, where `G` sorts after every extension of a prefix and `.`
    before. Open intervals are nested, so their prefix lengths differ. The stack is therefore a
    bitmask of lengths, maintained as a running sum that adds a bit to push and subtracts it to pop.
    """
    prefixes = (
        prefixes.toDF("prefix").distinct().withColumn("length", F.length("prefix"))
    )
    lengths = sorted(prefixes.agg(collect_set("length")).first()[0]) or [0]
    groups = [lit(list(group)) for group in batched(lengths, _BITS_PER_MASK)]

    # Truncate keys to the longest prefix, since the rest cannot affect matching.
    # Salt them with a hash so that equal keys can spread across ranges.
    key_prefix = F.hex(left("key", lit(lengths[-1])))
    points = probes.withColumn(
        "at", concat(key_prefix, lit("."), F.hex(xxhash64("page")))
    )
    intervals = prefixes.select(
        "length",
        F.hex("prefix").alias("at"),
        concat(F.hex("prefix"), lit("G")).alias("until"),
    )
    bounds = _sample_range_bounds(
        points.select("at").unionByName(intervals.select("at"))
    )

    # Replicate each interval's open and close events to every range it overlaps.
    range_ids = sequence(
        _range_index(col("at"), bounds), _range_index(col("until"), bounds)
    )
    endpoints = stack(lit(2), "at", lit(1), "until", lit(-1)).alias("at", "step")
    events = intervals.withColumn("range", explode(range_ids)).select(
        "range", "length", endpoints
    )

    def length_to_bit(group: Column, length: Column) -> Column:
        bit_index = nullif(array_position(group, length), lit(0)).cast("int") - 1
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    def decode_mask(group: Column, mask: Column) -> Column:
        return F.filter(group, lambda _, bit_index: getbit(mask, bit_index) == 1)

    window = (
        Window.partitionBy("range")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    masks = [
        F.sum(col("step") * length_to_bit(group, col("length"))).over(window)
        for group in groups
    ]
    open_lengths = concat(
        *(decode_mask(group, get("masks", k)) for k, group in enumerate(groups))
    )
    return (
        points.withColumn("range", _range_index(col("at"), bounds))
        .unionByName(events, allowMissingColumns=True)
        .withColumn("masks", array(*masks))
        .filter(col("step").isNull())
        .select(
            *probes.columns,
            transform(open_lengths, lambda n: left("key", n)).alias("stack"),
        )
    )


def _sample_range_bounds(keys: DataFrame) -> list[str]:
    """Sample sorted bounds for similarly sized ranges. Sampling affects only partition balance."""
    num_ranges = min(
        shuffle_partitions(keys.sparkSession) * _RANGES_PER_PARTITION, _MAX_RANGES
    )
    sample = keys.filter(
        deterministic_uniform("at") * keys.count() < num_ranges * _SAMPLES_PER_RANGE
    )
    sorted_keys = sort_array(collect_set("at"))
    return sample.agg(
        F.filter(sorted_keys, lambda _, i: i % _SAMPLES_PER_RANGE == 0)
    ).first()[0]


def _range_index(key: Column, bounds: list[str]) -> Column:
    """Return the number of bounds less than or equal to `key`, using binary search."""
    # A single literal is much cheaper to build and plan than thousands of them.
    bounds_array = split(lit(",".join(bounds)), ",")
    steps = lit([1 << power for power in reversed(range(len(bounds).bit_length() + 1))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) <= key, acc + step).otherwise(acc)

    return aggregate(steps, lit(0), advance)
