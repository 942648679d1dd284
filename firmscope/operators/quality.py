"""Data quality metrics and row-level validation. Issues are reported, not corrected."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from firmscope import codes
from firmscope.frames import (
    add_pushdown_barrier,
    ranking_order,
    create_literal_df,
    union_all,
)
from firmscope.functions.dates import parse_date
from firmscope.functions.identifiers import (
    CNPJ_PARTS,
    cnpj_number,
    has_right_check_digits,
    row_fingerprint,
)
from firmscope.functions.numbers import total
from firmscope.functions.text import PADDING_CHARS
from firmscope.operators import aggregates
from firmscope.operators.code_lists import WEIGHT, with_listed_flag
from firmscope.operators.marts import is_active
from firmscope.profiling import table_sizes
from firmscope.schemas import STAGING_COLUMNS
from firmscope.sources.scratch import materialized, workspace

# Foreign keys as (table, column, target table), grouped by key domain.
# Each references the first column of its target table.
FOREIGN_KEYS = (
    (
        ("estabelecimentos", "cnpj_basico", "empresas"),
        ("empresas", "cnpj_basico", "estabelecimentos"),
        ("socios", "cnpj_basico", "empresas"),
        ("simples", "cnpj_basico", "empresas"),
    ),
    (("estabelecimentos", "cnae_fiscal_principal", "cnaes"),),
    (("estabelecimentos", "municipio", "municipios"),),
    (("estabelecimentos", "motivo_situacao_cadastral", "motivos"),),
    (("estabelecimentos", "pais", "paises"), ("socios", "pais", "paises")),
    (("empresas", "natureza_juridica", "naturezas"),),
    (
        ("empresas", "qualificacao_responsavel", "qualificacoes"),
        ("socios", "qualificacao_socio", "qualificacoes"),
    ),
)

# Expected primary keys. Staging does not enforce uniqueness.
STAGING_KEYS = {
    "estabelecimentos": CNPJ_PARTS,
    "empresas": ("cnpj_basico",),
    "simples": ("cnpj_basico",),
    "cnaes": ("codigo",),
    "municipios": ("codigo",),
}

# Spark only uses whole-stage codegen for aggregations with fewer than about 100 buffer fields.
_COLUMNS_PER_SCAN = 15

_STATUS_AND_CODE_COUNTS_SCHEMA = (
    "situacao string, cnae string, n bigint, undated bigint"
)


def row_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return table_sizes(marts).select("tabela", "linhas")


def missing_start_share(establishments: DataFrame) -> DataFrame:
    """Return the percentage of establishments with no valid start date; null for an empty table."""
    null_pct = try_divide(100.0 * count_if(isnull("data_inicio")), count("*"))
    return establishments.agg(F.round(null_pct, 2).alias("pct_nulas"))


def orphan_activities(establishments: DataFrame, activities: DataFrame) -> DataFrame:
    """Count distinct activity codes that are in use but missing from the dimension table."""
    orphan_codes = (
        establishments.select("cnae").distinct().join(activities, "cnae", "left_anti")
    )
    return orphan_codes.agg(count("cnae").alias("cnaes_orfaos"))


def status_distribution(establishments: DataFrame) -> DataFrame:
    """Count establishments per status, sorted by descending count."""
    counts = establishments.groupBy("situacao").agg(count("*").alias("n"))
    return counts.orderBy(ranking_order("n", "situacao"))


def quality_checks(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Run the four quality checks on `marts`, keyed by table name, and return one row per metric.

    The establishments table is scanned once. Its counts are rolled up by status, with a zero-count
    placeholder row so that an empty table still produces a grand total.
    """
    establishments = marts["estabelecimentos"]
    row_count = col("n")
    is_missing_start = isnull("data_inicio")
    known_codes = marts["dim_cnae"].select("cnae", lit(True).alias("listed")).distinct()
    counts = establishments.groupBy("situacao", "cnae").agg(
        count("*").alias("n"), count_if(is_missing_start)
    )
    placeholder = create_literal_df(
        establishments.sparkSession,
        [(None, None, 0, 0)],
        _STATUS_AND_CODE_COUNTS_SCHEMA,
    )

    def build_metric(
        check_name: str, item: Column | str | None, value: Column
    ) -> Column:
        return struct(
            lit(check_name).alias("verificacao"),
            lit(item).cast("string").alias("item"),
            value.cast("double").alias("valor"),
        )

    overall_metrics = array(
        build_metric("linhas", "estabelecimentos", row_count),
        build_metric(
            "pct_nulas", None, F.round(try_divide(100.0 * col("undated"), row_count), 2)
        ),
        build_metric("cnaes_orfaos", None, col("orphans")),
    )
    status_metrics = array(build_metric("situacao", col("situacao"), row_count))
    establishment_metrics = (
        placeholder.union(counts)
        .join(known_codes, "cnae", "left")
        .rollup("situacao")
        .agg(
            (grouping_id() == 1).alias("overall"),
            F.sum("n").alias("n"),
            F.sum("undated").alias("undated"),
            count_distinct(when(isnull("listed"), col("cnae"))).alias("orphans"),
        )
        .select(
            inline(
                when(col("overall"), overall_metrics).when(
                    row_count > 0, status_metrics
                )
            )
        )
    )
    other_counts = row_counts(
        {name: df for name, df in marts.items() if df is not establishments}
    )
    return establishment_metrics.union(
        other_counts.select(lit("linhas"), "tabela", col("linhas").cast("double"))
    )


def fact_reconciliation(
    fact_summary: DataFrame,
    status_counts: DataFrame,
    active_by_municipality: DataFrame,
    monthly_openings: DataFrame,
    as_of: date,
) -> DataFrame:
    """Reconcile the fact table's per-state totals against three aggregate tables.

    Differences come from unknown municipalities, duplicate codes and start dates later in the year
    than `as_of`, which the fact table and the aggregates handle differently.
    """
    in_year_range = col("ano_abertura").between(
        aggregates.OPENINGS_SINCE.year, as_of.year
    )
    checks = {
        "situacao": (lit(True), status_counts, "estabelecimentos"),
        "municipios": (is_active(), active_by_municipality, "ativos"),
        "aberturas": (in_year_range, monthly_openings, "aberturas"),
    }
    applicable_checks = array_compact(
        array(*(when(condition, name) for name, (condition, *_) in checks.items()))
    )
    fact_counts = fact_summary.select(
        explode(applicable_checks).alias("verificacao"),
        "uf",
        col("quantidade").alias("no_fato"),
    )
    aggregate_counts = [
        df.select(
            lit(name).alias("verificacao"), "uf", col(measure).alias("no_agregado")
        )
        for name, (_, df, measure) in checks.items()
    ]
    return (
        union_all([fact_counts, *aggregate_counts])
        .groupBy("verificacao", "uf")
        .agg(
            total("no_fato").alias("no_fato"), total("no_agregado").alias("no_agregado")
        )
        .withColumn("diferenca", col("no_agregado") - col("no_fato"))
    )


def reconcile_marts(marts: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Run `fact_reconciliation` without precomputed aggregates, scanning establishments once."""
    establishments = add_pushdown_barrier(marts["estabelecimentos"], "data_inicio")
    municipalities = marts["dim_municipio"]
    with workspace(establishments.sparkSession, "reconciliation") as scratch:
        counts = scratch.store(
            aggregates.local_counts(establishments, marts["dim_cnae"], as_of)
        )
        differences = fact_reconciliation(
            aggregates.summarize_counts(counts, municipalities),
            aggregates.stock_of(counts),
            aggregates.active_by_municipality(
                counts.withColumn(WEIGHT, col("linhas")), municipalities
            ),
            counts.filter("na_serie").withColumnRenamed(WEIGHT, "aberturas"),
            as_of,
        )
        return materialized(differences)


def orphan_links(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-null rows, orphan rows and distinct orphan values for each staging foreign key."""
    return union_all(
        _count_orphan_keys(staging, foreign_keys) for foreign_keys in FOREIGN_KEYS
    )


def _count_orphan_keys(
    staging: Mapping[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Count orphans for all foreign keys in one key domain, using a single shuffle and no joins."""
    key_columns = {target: STAGING_COLUMNS[target][0] for _, _, target in foreign_keys}
    key_columns |= {table: column for table, column, _ in foreign_keys}
    key_values = union_all(
        staging[table].select(col(column).alias("valor"), lit(True).alias(table))
        for table, column in key_columns.items()
    )
    counts = key_values.dropna(subset=["valor"]).groupBy("valor")
    counts = counts.agg(*(count(table).alias(table) for table in key_columns))

    def build_metrics(table: str, column: str, target: str) -> Column:
        is_orphan = (col(table) > 0) & (col(target) == 0)
        return struct(
            lit(table).alias("tabela"),
            lit(column).alias("coluna"),
            total(table).alias("preenchidas"),
            total(table, is_orphan).alias("orfas"),
            count_if(is_orphan).alias("codigos_orfaos"),
        )

    metrics = array(*(build_metrics(*foreign_key) for foreign_key in foreign_keys))
    return counts.agg(metrics.alias("links")).select(inline("links"))


def repeated_keys(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys. `versoes` is 1 for exact duplicates and higher for conflicting rows."""
    fingerprints = union_all(
        staging[table].select(
            lit(table).alias("tabela"),
            concat(*key_columns).alias("chave"),
            *row_fingerprint(STAGING_COLUMNS[table]),
        )
        for table, key_columns in STAGING_KEYS.items()
    )
    return (
        fingerprints.dropna(subset=["chave"])
        .groupBy(fingerprints.columns)
        .count()
        .groupBy("tabela", "chave")
        .agg(F.sum("count").alias("linhas"), count("*").alias("versoes"))
        .filter(col("linhas") > 1)
    )


def column_completeness(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each staging column: counts of null, empty and padded values, and maximum length.

    Source fields map to columns by position, so a sudden change in these metrics signals schema
    drift. Each column is read once, and only its aggregates are shuffled.
    """

    def build_metrics(name: str) -> Column:
        return expr(f"""
            struct('{name}' AS coluna,
                   count(*) AS linhas,
                   count_if({name} IS NULL) AS nulos,
                   count_if({name} = '') AS vazios,
                   count_if({name} != btrim({name}, '{PADDING_CHARS}')) AS com_espacos,
                   bigint(max(length({name}))) AS maior)
        """)

    def profile_columns(table: str, columns: Sequence[str]) -> DataFrame:
        metrics = staging[table].agg(
            array(*map(build_metrics, columns)).alias("columns")
        )
        return metrics.select(lit(table).alias("tabela"), inline("columns"))

    return union_all(
        profile_columns(table, df.columns[offset : offset + _COLUMNS_PER_SCAN])
        for table, df in staging.items()
        for offset in range(0, len(df.columns), _COLUMNS_PER_SCAN)
    )


def irregular_head_offices(establishments: DataFrame) -> DataFrame:
    """Find companies with zero or multiple head offices among their distinct non-null CNPJs.

    Metrics based on head offices, such as median capital, omit or overcount these companies.
    """
    return (
        establishments.filter(isnotnull("cnpj"))
        .groupBy("cnpj_basico", "cnpj")
        .agg(bool_or("eh_matriz").alias("eh_matriz"))
        .groupBy("cnpj_basico")
        .agg(
            count("*").alias("estabelecimentos"),
            count_if("eh_matriz").alias("matrizes"),
        )
        .filter(col("matrizes") != 1)
    )


def with_validation_errors(
    estabelecimentos: DataFrame, cnaes: DataFrame, municipios: DataFrame, as_of: date
) -> DataFrame:
    """Add `falhas`, a comma-separated list of failed validation rules, to staged establishments.

    It is empty for valid rows. Values are not trimmed, and a null fails its rule.
    """
    cnpj = col("number")
    rules = {
        "formato": cnpj.isNotNull(),
        "digito": cnpj.isNull() | has_right_check_digits(cnpj),
        "data_inicio": parse_date(col("data_inicio_atividade")) <= as_of,
        "situacao": col("situacao_cadastral").isin(*codes.STATUSES),
        "cnae": col("known_activity"),
        "municipio": col("known_town"),
    }
    failures = (
        when(is_valid, None).otherwise(name) for name, is_valid in rules.items()
    )
    df = estabelecimentos.withColumn("number", cnpj_number())
    df = with_listed_flag(df, "cnae_fiscal_principal", cnaes, "known_activity")
    df = with_listed_flag(df, "municipio", municipios, "known_town")
    validated = df.select(
        *estabelecimentos.columns, concat_ws(",", *failures).alias("falhas")
    )
    return add_pushdown_barrier(validated, "falhas")
