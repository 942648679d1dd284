"""Every query whose result SQL can state gives the rows, columns and types of that SQL."""

from functools import partial

import pytest

from firmscope.queries import (
    aggregates,
    aggregates_sql,
    analyses,
    analyses_sql,
    changes,
    changes_sql,
    marts,
    marts_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from firmscope.session import run_concurrently
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    publishing.build_marts: publishing_sql.BUILT_TABLE_SIZES,
    publishing.export_aggregates: publishing_sql.MANIFEST_ENTRIES,
    publishing.export_manifest: publishing_sql.MANIFEST,
    publishing.dashboard_headlines: reports_sql.DASHBOARD_HEADLINES,
    marts.dim_activity: marts_sql.DIM_ACTIVITY,
    marts.dim_municipality: marts_sql.DIM_MUNICIPALITY,
    marts.companies: marts_sql.COMPANIES,
    marts.establishments: marts_sql.ESTABLISHMENTS,
    aggregates.monthly_openings: aggregates_sql.MONTHLY_OPENINGS,
    aggregates.status_counts: aggregates_sql.STATUS_COUNTS,
    aggregates.active_by_activity: aggregates_sql.ACTIVE_BY_ACTIVITY,
    aggregates.monthly_flows: aggregates_sql.MONTHLY_FLOWS,
    aggregates.cohort_survival: aggregates_sql.COHORT_SURVIVAL,
    aggregates.active_by_municipality: aggregates_sql.ACTIVE_BY_MUNICIPALITY,
    aggregates.fact_summary: aggregates_sql.FACT_SUMMARY,
    aggregates.trade_name_counts: aggregates_sql.TRADE_NAME_COUNTS,
    aggregates.email_domains: aggregates_sql.EMAIL_DOMAINS,
    aggregates.oldest_active: aggregates_sql.OLDEST_ACTIVE,
    aggregates.median_capital: aggregates_sql.MEDIAN_CAPITAL,
    reports.sliced_by_dimensions: reports_sql.SLICED_BY_DIMENSIONS,
    reports.sliced_by_years: reports_sql.SLICED_BY_YEARS,
    reports.filter_options: reports_sql.FILTER_OPTIONS,
    reports.kpi_stock: reports_sql.KPI_STOCK,
    reports.kpi_year_openings: reports_sql.KPI_YEAR_OPENINGS,
    reports.kpi_cohort_survival: reports_sql.KPI_COHORT_SURVIVAL,
    reports.openings_moving_avg: reports_sql.OPENINGS_MOVING_AVG,
    reports.net_balance: reports_sql.NET_BALANCE,
    reports.survival_curve: reports_sql.SURVIVAL_CURVE,
    reports.half_survival_cohort: reports_sql.HALF_SURVIVAL_COHORT,
    reports.cohort_by_town: reports_sql.COHORT_BY_TOWN,
    reports.sector_breakdown: reports_sql.SECTOR_BREAKDOWN,
    reports.sector_drilldown: reports_sql.SECTOR_DRILLDOWN,
    reports.top_activities: reports_sql.TOP_ACTIVITIES,
    reports.top_capital_sectors: reports_sql.TOP_CAPITAL_SECTORS,
    reports.active_by_state: reports_sql.ACTIVE_BY_STATE,
    reports.leading_state: reports_sql.LEADING_STATE,
    reports.top_municipalities: reports_sql.TOP_MUNICIPALITIES,
    reports.status_share: reports_sql.STATUS_SHARE,
    reports.status_grid: reports_sql.STATUS_GRID,
    reports.status_pivot: reports_sql.STATUS_PIVOT,
    reports.top_trade_names: reports_sql.TOP_TRADE_NAMES,
    reports.oldest_companies: reports_sql.OLDEST_COMPANIES,
    reports.domain_share: reports_sql.DOMAIN_SHARE,
    reports.labelled_activities: reports_sql.LABELLED_ACTIVITIES,
    quality.quality_checks: quality_sql.QUALITY_CHECKS,
    quality.row_counts: quality_sql.ROW_COUNTS,
    quality.missing_start_share: quality_sql.MISSING_START_SHARE,
    quality.orphan_activities: quality_sql.ORPHAN_ACTIVITIES,
    quality.status_distribution: quality_sql.STATUS_DISTRIBUTION,
    quality.fact_reconciliation: quality_sql.FACT_RECONCILIATION,
    quality.orphan_links: quality_sql.ORPHAN_LINKS,
    quality.repeated_keys: quality_sql.REPEATED_KEYS,
    quality.column_completeness: quality_sql.COLUMN_COMPLETENESS,
    quality.irregular_head_offices: quality_sql.IRREGULAR_HEAD_OFFICES,
    quality.quarantined_establishments: quality_sql.QUARANTINED_ESTABLISHMENTS,
    changes.merged_establishments: changes_sql.MERGED_ESTABLISHMENTS,
    changes.status_history: changes_sql.STATUS_HISTORY,
    changes.status_transitions: changes_sql.STATUS_TRANSITIONS,
    changes.status_movement: changes_sql.STATUS_MOVEMENT,
    streams.live_monthly_flows: streams_sql.LIVE_MONTHLY_FLOWS,
    streams.current_status: streams_sql.CURRENT_STATUS,
    streams.delivery_quality: streams_sql.DELIVERY_QUALITY,
    analyses.company_profile: analyses_sql.COMPANY_PROFILE,
    analyses.branch_reach: analyses_sql.BRANCH_REACH,
    analyses.closure_sweeps: analyses_sql.CLOSURE_SWEEPS,
    analyses.mei_openings: analyses_sql.MEI_OPENINGS,
    analyses.tax_regime_stock: analyses_sql.TAX_REGIME_STOCK,
    analyses.partner_mix: analyses_sql.PARTNER_MIX,
    analyses.secondary_activity_reach: analyses_sql.SECONDARY_ACTIVITY_REACH,
    analyses.activity_pairs: analyses_sql.ACTIVITY_PAIRS,
    analyses.local_specialties: analyses_sql.LOCAL_SPECIALTIES,
    analyses.lifetime_survival: analyses_sql.LIFETIME_SURVIVAL,
    analyses.shared_emails: analyses_sql.SHARED_EMAILS,
    analyses.partner_name_matches: analyses_sql.PARTNER_NAME_MATCHES,
    analyses.business_groups: analyses_sql.BUSINESS_GROUPS,
    analyses.ownership_chains: analyses_sql.OWNERSHIP_CHAINS,
    analyses.group_footprint: analyses_sql.GROUP_FOOTPRINT,
    analyses.successor_companies: analyses_sql.SUCCESSOR_COMPANIES,
    publishing.delivery_refresh: publishing_sql.REFRESHED_EXPORT,
    publishing.stored_reports: publishing_sql.REPORT_FIGURES,
    changes.flow_movement: changes_sql.FLOW_MOVEMENT,
    changes.current_establishments: changes_sql.CURRENT_ESTABLISHMENTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_agrees_with_sql(spark, query, sample, messy, empty):
    def check(folder: str) -> None:
        try:
            assert_matches_sql(query(spark, folder), folder, REFERENCE_SQL[query])
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    run_concurrently(
        spark, [partial(check, folder) for folder in (sample, messy, empty)]
    )
