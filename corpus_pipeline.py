"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages but the last return the five columns in `COLUMNS` and drop any others. Empty input produces
empty output, texts are never truncated, and ids may be null. Duplicate rows are kept or dropped
together, except in the near-duplicate stage, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from firmscope.llm import decontamination, jaccard_join, language_id, packing
from firmscope.llm.columns import document_key
from firmscope.llm.queries import read_table, standard_mix
from firmscope.llm.tokenizer import read_vocabulary
from firmscope.sources.scratch import lookup, new_scratch_path, workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty or match no labelled language, and impute null `lang`."""
    identifier = language_id.fit_language_identifier(docs)
    accepted_df = identifier.identified(docs.select(*COLUMNS)).filter(
        ~col("found.rejected")
    )
    return accepted_df.withColumn("lang", coalesce("lang", "found.lang")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words are kept."""
    clusters_df = jaccard_join.near_duplicate_classes(docs).filter(
        col("class_size") > 1
    )
    canonical_groups = _filter_by_membership(
        docs, clusters_df.filter("kept"), "left_semi"
    ).groupBy("doc_id", "text")
    min_metadata = F.min(struct("lang", "source", "n_chars")).alias("rest")
    canonical_df = canonical_groups.agg(min_metadata).select("doc_id", "text", "rest.*")
    return _filter_by_membership(docs, clusters_df, "left_anti").unionByName(
        canonical_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with at least 5% benchmark overlap. Null and empty texts are kept."""
    contamination_df = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _filter_by_membership(
        docs, contamination_df.filter("contaminated"), "left_anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens with the standard mix. A null source or language is its own group."""
    return _filter_by_membership(
        docs, standard_mix(docs).filter("selected"), "left_semi"
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into token id sequences. A null or empty text yields only its end token."""
    return packing.pack_documents(docs, read_vocabulary())


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and write the sequences to `destination`.

    Each stage's output is materialized as Parquet on shared storage and read by the next stage.
    """
    *filter_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir)
    destination = destination or new_scratch_path(spark, "sequences")
    with workspace(spark, "corpus") as scratch, scratch.enclosing():
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return packing.write_sequences(packing_stage(spark, docs, sf_dir), destination)


def _filter_by_membership(
    docs: DataFrame, keys_df: DataFrame, join_type: str
) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the documents whose key is in `keys_df`."""
    keyed_df = docs.select(*COLUMNS, document_key())
    return keyed_df.join(lookup(keys_df.select("doc")), "doc", join_type).select(
        *COLUMNS
    )
