"""Queries that run each corpus operator with default settings, given a session and input folder.

The folder contains `documents.parquet` and, where needed, `labels`, `benchmark` and `pages`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from firmscope.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    packing,
    quality,
    secret_scan,
    url_filter,
)
from firmscope.llm.tokenizer import read_vocabulary
from firmscope.sources.inputs import input_path
from firmscope.sources.scratch import new_scratch_path, workspace

# Minimum score for a text to be classified as high quality.
GOOD_QUALITY_THRESHOLD = 0.3

# Default URL rules as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# The standard mix rebalances sources strongly, and languages and topics mildly.
STANDARD_MARGINALS = (
    mixing.Marginal("topic", exponent=0.8),
    mixing.Marginal("lang", exponent=0.7),
    mixing.Marginal("source", exponent=0.5),
)


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(input_path(folder, table))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold`, based on the CRC-32 of its id. Null ids never are."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier with a 20% holdout and score every document."""
    docs = read_table(spark, folder).select("doc_id", "text")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, folder, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    with workspace(spark, "labels") as work:
        model = quality.fit_quality_model(
            docs.join(work.lookup(labels.filter(~held_out)), "doc_id")
        )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with exact and near-duplicates of earlier lines removed."""
    return line_dedup.remove_similar_lines(read_table(spark, folder))


def standard_mix(docs: DataFrame) -> DataFrame:
    """Sample half the tokens using the standard mix, inferring topics from the text."""
    return mixing.mix_to_targets(
        docs.withColumn("topic", mixing.phrase_topic(col("text"))), STANDARD_MARGINALS
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and selection flag under the standard mix."""
    mixed = standard_mix(read_table(spark, folder))
    return mixed.select("doc_id", "strata.*", "n_tokens", "probability", "selected")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = exact_dedup.group_exact_duplicates(read_table(spark, folder))
    return groups.withColumnRenamed("digest", "text_sha256")


def secret_findings(
    spark: SparkSession, folder: str, ledger_path: str | None = None
) -> DataFrame:
    """Locate secrets in each document, without rescanning texts in a previous run's ledger."""
    ledger = secret_scan.open_ledger(
        spark, ledger_path or new_scratch_path(spark, "ledger")
    )
    scanned = secret_scan.scan_versions(read_table(spark, folder), ledger, ["doc_id"])

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token training sequences and write them to `destination`."""
    sequences = packing.pack_documents(read_table(spark, folder), read_vocabulary())
    return packing.write_sequences(
        sequences, destination or new_scratch_path(spark, "sequences")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked under the default URL rules."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, folder, "pages"), rules)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.near_duplicate_classes(read_table(spark, folder)).drop("doc")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    docs = read_table(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labeled texts with a one-third holdout and predict every document's language."""
    docs = read_table(spark, folder)
    held_out = _in_fold(1, 3)
    model = language_id.fit_language_identifier(docs.filter(~held_out))
    predictions = model.identified(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )
