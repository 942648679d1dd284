"""Partner analytics: composition, fuzzy name matching, ownership chains and business groups."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc_nulls_first,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    struct,
    trim,
    upper,
    when,
)

from firmscope import codes
from firmscope.frames import top_k_per_group, union_all
from firmscope.functions.numbers import total
from firmscope.functions.text import cleaned, empty_as_null, is_digits
from firmscope.operators.code_lists import with_description
from firmscope.operators.graphs import connected_components, shortest_distances
from firmscope.operators.marts import is_active, is_active_head_office, is_closed
from firmscope.operators.similarity import find_fuzzy_matches
from firmscope.sources.scratch import Workspace, materialized, workspace

# The registry masks CPFs (personal tax IDs), so the name is also needed to identify a person.
_PERSON_KEY = ["nome_socio", "cnpj_cpf_socio"]


def partner_mix(
    socios: DataFrame,
    establishments: DataFrame,
    qualificacoes: DataFrame,
    paises: DataFrame,
) -> DataFrame:
    """Count partners of companies with an active head office by partner type, role and country."""
    keys = ["identificador_socio", "qualificacao", "pais"]
    enriched = with_description(
        socios, "qualificacao_socio", qualificacoes, "qualificacao"
    )
    enriched = with_description(
        enriched.withColumnRenamed("pais", "code"), "code", paises, "pais"
    )
    active_companies = (
        establishments.filter(is_active_head_office()).select("cnpj_basico").distinct()
    )
    return (
        enriched.groupBy("cnpj_basico", *keys)
        .count()
        .join(active_companies, "cnpj_basico")
        .groupBy(keys)
        .agg(F.sum("count").alias("vinculos"), count("*").alias("empresas"))
    )


def _filter_person_partners(socios: DataFrame) -> DataFrame:
    return socios.filter(col("identificador_socio") == codes.PERSON_PARTNER)


def partner_name_matches(socios: DataFrame) -> DataFrame:
    """Find likely duplicate partners: names within edit distance 2 that share a masked CPF."""
    normalized_names = _filter_person_partners(socios).select(
        empty_as_null(col("cnpj_cpf_socio")).alias("number"),
        upper(cleaned(col("nome_socio"))).alias("name"),
    )
    pairs = find_fuzzy_matches(normalized_names, "number", "name")
    return pairs.toDF("cnpj_cpf_socio", "nome_a", "nome_b", "distancia")


def ownership_edges(socios: DataFrame) -> DataFrame:
    """Return edges from each company (`source`) to its corporate partners (`target`)."""
    partner_id = col("cnpj_cpf_socio")
    is_company = (col("identificador_socio") == codes.COMPANY_PARTNER) & is_digits(
        partner_id, 14
    )
    return socios.filter(is_company).select(
        col("cnpj_basico").alias("source"), partner_id.substr(1, 8).alias("target")
    )


def _company_person_pairs(socios: DataFrame) -> DataFrame:
    """Return (company, person) pairs for individual partners with a non-blank name and CPF."""
    has_person_key = (trim("nome_socio") != "") & (trim("cnpj_cpf_socio") != "")
    return (
        _filter_person_partners(socios)
        .filter(has_person_key)
        .select("cnpj_basico", *_PERSON_KEY)
    )


def _shared_partner_edges(socios: DataFrame, scratch: Workspace) -> DataFrame:
    """Link each person's companies to the one with the lowest ID, avoiding all-pairs edges."""
    partner_links = _company_person_pairs(socios).withColumnRenamed(
        "cnpj_basico", "source"
    )
    shared_partners = (
        partner_links.groupBy(_PERSON_KEY)
        .agg(F.min("source").alias("target"), F.max("source").alias("last"))
        .filter(col("target") != col("last"))
        .drop("last")
    )
    return partner_links.join(scratch.store(shared_partners), _PERSON_KEY).select(
        "source", "target"
    )


def business_groups(socios: DataFrame) -> DataFrame:
    """Group companies into connected components by ownership and shared individual partners.

    `grupo` is the group's lowest company ID and `tamanho` is its size (1 for an isolated company).
    """
    ownership = ownership_edges(socios)
    companies = (
        socios.select("cnpj_basico").union(ownership.select("target")).distinct()
    )
    with workspace(socios.sparkSession, "groups") as scratch:
        edges = ownership.unionByName(_shared_partner_edges(socios, scratch))
        components = connected_components(edges, scratch.new_path())
        groups = components.groupBy("component").agg(
            F.min("node").alias("grupo"), count("*").alias("tamanho")
        )
        members = components.toDF("cnpj_basico", "component").join(
            scratch.store(groups), "component"
        )
        return materialized(
            companies.join(members, "cnpj_basico", "left").select(
                "cnpj_basico",
                coalesce("grupo", "cnpj_basico").alias("grupo"),
                coalesce("tamanho", lit(1)).alias("tamanho"),
            )
        )


def group_footprint(
    groups: DataFrame, establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count companies, active establishments and states, and sum share capital, per group.

    `groups` is the output of `business_groups`, and `establishments` must include `cnpj_ordem`.
    Each company counts once, using its maximum capital; intra-group holdings are not netted out.
    """
    join_key = "cnpj_basico"
    active = establishments.filter(is_active())
    company_metrics = union_all(
        [
            active.select(join_key, "cnpj_ordem")
            .dropna()
            .distinct()
            .groupBy(join_key)
            .count(),
            active.select(join_key, "uf").dropna().distinct(),
            companies.groupBy(join_key).agg(
                F.max("capital_social").alias("capital_social")
            ),
        ]
    )
    return (
        groups.join(company_metrics, join_key, "left")
        .groupBy("grupo", col("tamanho").alias("empresas"))
        .agg(
            total("count").alias("ativos"),
            count_distinct("uf").alias("ufs"),
            F.sum("capital_social").alias("capital_social"),
        )
    )


def successor_companies(
    establishments: DataFrame, socios: DataFrame, as_of: date
) -> DataFrame:
    """Match each closed company to the next one opened by any of its individual partners.

    Company dates come from head offices. `dias` is the gap in days and `socios` is the number of
    shared individual partners. Each person's events are scanned in date order, which avoids a
    pairwise join explosion for partners in many companies.
    """
    start_date = col("data_inicio")
    closure_date = col("data_situacao")
    company_dates = (
        establishments.filter("eh_matriz")
        .groupBy("cnpj_basico")
        .agg(
            F.min(when(start_date <= as_of, start_date)).alias("data_inicio"),
            F.max(when(is_closed() & (closure_date <= as_of), closure_date)).alias(
                "data_baixa"
            ),
        )
    )
    with workspace(socios.sparkSession, "successors") as scratch:
        partner_links = scratch.store(
            _company_person_pairs(socios)
            .join(scratch.store(company_dates), "cnpj_basico")
            .distinct()
        )
        # Invalid dates can put a company's start after its own closure, causing a self-match.
        is_self_match = col("next.sucessora") == col("cnpj_basico")
        successor = when(is_self_match, col("after_next")).otherwise(col("next"))
        return materialized(
            partner_links.join(
                scratch.store(_find_next_openings(partner_links)),
                [*_PERSON_KEY, "data_baixa"],
            )
            .filter(successor.isNotNull())
            .groupBy("cnpj_basico", "data_baixa", successor.alias("successor"))
            .count()
            .groupBy("cnpj_basico", "data_baixa")
            .agg(F.min(struct("successor.*", "count")).alias("first"))
            .select(
                "cnpj_basico",
                "data_baixa",
                "first.sucessora",
                "first.data_inicio",
                datediff("first.data_inicio", "data_baixa")
                .cast("bigint")
                .alias("dias"),
                col("first.count").alias("socios"),
            )
        )


def _find_next_openings(partner_links: DataFrame) -> DataFrame:
    """For each person and closure date, return their first two companies opened after that date."""
    company = struct("data_inicio", col("cnpj_basico").alias("sucessora"))
    person_window = Window.partitionBy(_PERSON_KEY)
    opening_keys = [*_PERSON_KEY, "data_inicio"]
    openings = top_k_per_group(
        partner_links.dropna(subset="data_inicio"),
        opening_keys,
        [col("cnpj_basico")],
        2,
    )
    following_company = lead(company).over(
        person_window.orderBy("data_inicio", "cnpj_basico")
    )
    candidates = struct(
        company.alias("next"), following_company.alias("after_next")
    ).alias("both")
    closures = partner_links.select(*_PERSON_KEY, "data_baixa").dropna().distinct()
    event_date = coalesce("data_baixa", "data_inicio")
    backfill_window = person_window.orderBy(event_date.desc(), desc_nulls_first("both"))
    return (
        union_all([closures, openings.select(*opening_keys, candidates)])
        .select(
            *closures.columns,
            last("both", ignorenulls=True).over(backfill_window).alias("found")
        )
        .dropna()
        .select(*closures.columns, "found.*")
    )


def ownership_chains(socios: DataFrame) -> DataFrame:
    """Return each company's direct and indirect corporate owners, with hop count `distancia`.

    `topo` flags owners with no corporate owner of their own, and `circular` flags ownership cycles.
    """
    with workspace(socios.sparkSession, "chains") as scratch:
        chains = shortest_distances(ownership_edges(socios), scratch.new_path())
        owned_companies = scratch.lookup(
            chains.filter(col("distance") == 1).select("source").distinct()
        )
        reversed_chains = chains.select(
            col("target").alias("source"),
            col("source").alias("target"),
            lit(True).alias("returns"),
        )
        # Force a sort-merge join: pairs from high-degree nodes compress so well that their file
        # size could fall below the broadcast threshold.
        return materialized(
            chains.join(reversed_chains.hint("merge"), ["source", "target"], "left")
            .join(
                owned_companies.toDF("target").withColumn("owned", lit(True)),
                "target",
                "left",
            )
            .select(
                col("source").alias("cnpj_basico"),
                col("target").alias("controladora"),
                col("distance").alias("distancia"),
                isnull("owned").alias("topo"),
                isnotnull("returns").alias("circular"),
            )
        )
