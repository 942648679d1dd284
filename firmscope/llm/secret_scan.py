"""Incremental secret scanning backed by a blob ledger, using only built-in DataFrame functions.

Each file version is identified by the SHA-256 of its text. The ledger records the rule versions
each blob has been scanned with and the offsets of any findings; it never stores the secrets.
A run scans only the (blob, rule version) pairs missing from the ledger, appends the results, and
joins the findings back to every path and version that references the blob.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from firmscope.llm.columns import text_or_empty
from firmscope.sources.scratch import Workspace, workspace
from firmscope.sources.tables import Table

_FINDINGS_TYPE = "array<struct<rule: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob string, rules array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule: a Java regex whose capture `group` holds the secret.

    The pattern must never match the empty string, and `group` must end where the match ends.
    Matches are leftmost and non-overlapping; those with a secret shorter than `min_length` are
    dropped after matching. A finding spans the secret, or the full match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Hash of the rule definition, so editing a rule invalidates its earlier findings."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key IDs and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Additional formats defined by open standards: PEM, JSON Web Tokens, HTTP authorization and URLs.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"Bearer +([\w.~+/=-]{20,})", group=1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
)


def open_ledger(spark: SparkSession, path: str) -> Table:
    """Open the ledger in a shared directory, creating it if missing. Appends are atomic."""
    ledger = Table(spark, path, _LEDGER_SCHEMA)
    if not ledger.exists():
        null_array = lit(None).cast(f"array<struct<{_LEDGER_SCHEMA}>>")
        ledger.replace(spark.range(0).select(inline(null_array)))
    return ledger


def scan_versions(
    versions: DataFrame,
    ledger: Table,
    keys: Sequence[str] = ("path", "version"),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan each row's `text` and return its `keys`, content hash (`blob`) and `findings`.

    A finding has a `kind` and zero-based code point offsets `start` and `end` (exclusive).
    Findings are sorted by start, then by rule order. Null text is treated as empty and has no
    findings; long text is not truncated. Keys may be null or duplicated, and each row gets the
    findings for its own text. Other columns are not read, and empty input returns no rows.
    """
    hashed = versions.select(
        struct(*keys).alias("place"),
        sha2(text_or_empty(), 256).alias("blob"),
        text_or_empty().alias("text"),
    )
    with workspace(versions.sparkSession, "secrets") as ws:
        ledger.append(
            _scan_blobs(_find_unscanned_blobs(hashed, ledger.read(), rules, ws), rules)
        )

    blob_findings = (
        ledger.read()
        .select("blob", inline("findings"))
        .withColumn(
            "rank", array_position(_rule_versions(rules), col("rule")).cast("int")
        )
        .filter(col("rank") > 0)
        .groupBy("blob")
        .agg(sort_array(collect_set(struct("start", "rank", "end"))).alias("found"))
    )

    def format_finding(finding: Column) -> Column:
        kind = element_at(lit([rule.kind for rule in rules]), finding["rank"])
        return struct(
            kind.alias("kind"), *(finding[key].alias(key) for key in ("start", "end"))
        )

    findings = coalesce(transform("found", format_finding), array())
    return hashed.join(blob_findings, "blob", "left").select(
        "place.*", "blob", findings.alias("findings")
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])


def _find_unscanned_blobs(
    df: DataFrame, ledger: DataFrame, rules: Sequence[Rule], ws: Workspace
) -> DataFrame:
    """Return one copy of each blob that has not yet been scanned with all of `rules`."""
    df = df.select("blob", xxhash64("place").alias("copy"), "text")
    scanned = ledger.groupBy("blob").agg(flatten(collect_list("rules")).alias("seen"))
    missing_rules = array_except(_rule_versions(rules), coalesce("seen", array()))
    pending = (
        df.groupBy("blob")
        .agg(F.min("copy").alias("copy"))
        .join(scanned, "blob", "left")
        .select("blob", "copy", missing_rules.alias("rules"))
        .filter(size("rules") > 0)
    )
    # Materializing gives Spark size statistics, so a run with few new blobs avoids shuffling text.
    return df.join(ws.store(pending), ["blob", "copy"])


def _extract_matches(rule: Rule) -> Column:
    """Return each match's index, end offset relative to the previous match, and span length."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["match" if rule.whole_match else "secret"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("counts"),
        )

    rule_applies = array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return when(rule_applies, transform(segments, to_match_struct)).otherwise(array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return new ledger rows. End offsets are the running sum of `advance`."""
    end_offset = F.sum("advance").over(
        Window.partitionBy("blob", "rule").orderBy("number")
    )
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return (
        blobs.select(
            "blob", "rules", inline_outer(concat(*map(_extract_matches, rules)))
        )
        .repartition("blob")
        .distinct()
        .withColumn("end", end_offset)
        .groupBy("blob", "rules")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )
