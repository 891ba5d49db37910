"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables as Parquet (``<name>.parquet``) and returns the result DataFrame.

Jobs that store tables write them under the session's shared folder
(``stakeflow.session.shared_dir``), replacing earlier versions safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow import session
from stakeflow.operators import allocation, approx, balance, cleaning, graph, marts, matching, quality, reconcile, reports
from stakeflow.plans import refresh
from stakeflow.plans.sharing import build_named_marts, describe_named_tables, load_named_tables, publish_tables
from stakeflow.sources import csv as csv_source
from stakeflow.sources import store
from stakeflow.sources.tables import (
    INVESTMENTS,
    PRODUCTION,
    RESERVES,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    STAKES,
    WORKBOOK_CELLS,
    register_source_views as _register_views,
    scan_source_table,
    scan_source_tables,
)


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return scan_source_table(spark, source_dir, name)


def warehouse(spark: SparkSession) -> str:
    """Folder of the tables the jobs store."""
    return session.shared_dir(spark, "warehouse")


def _facts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return scan_source_tables(spark, source_dir, (INVESTMENTS, RESERVES, PRODUCTION))


def _investment_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.investments_by_participation(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def _reserves_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.reserves_by_participation(_t(spark, source_dir, RESERVES), _t(spark, source_dir, STAKES))


# Ownership marts -----------------------------------------------------------


def investments_by_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment mart, stored as ``dash_investments_by_participation``."""
    stored = store.save_table(_investment_mart(spark, source_dir), warehouse(spark), refresh.INVESTMENT_MART)
    return marts.sorted_mart(stored)


def reserves_by_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """2P reserves mart, stored as ``dash_reserves_by_participation``."""
    stored = store.save_table(_reserves_mart(spark, source_dir), warehouse(spark), refresh.RESERVES_MART)
    return marts.sorted_mart(stored)


def production_by_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly oil and gas production split between the state company and private companies."""
    return marts.production_by_participation(_t(spark, source_dir, PRODUCTION), _t(spark, source_dir, STAKES))


def reserves_all_categories_by_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reserves mart for every category label as stored."""
    reserves, stakes = _t(spark, source_dir, RESERVES), _t(spark, source_dir, STAKES)
    return marts.reserves_all_categories_by_participation(reserves, stakes)


def allocate_investment_by_stake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level allocation of positive investment to each stake holder, or to the state company."""
    return marts.allocate_investment_by_stake(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def investment_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive investment allocated to each holding company per year."""
    return marts.investment_by_company(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def reserves_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """2P oil and gas reserves allocated to each holding company per year."""
    return marts.reserves_by_company(_t(spark, source_dir, RESERVES), _t(spark, source_dir, STAKES))


def investment_by_block_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive investment per block and year, before any ownership split."""
    return marts.investment_by_block_year(_t(spark, source_dir, INVESTMENTS))


def investment_by_activity_and_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """The investment mart with the cleaned activity as an extra group."""
    return marts.investment_by_activity_and_class(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store both marts; one row per mart with its row count."""
    return refresh.build_marts(scan_source_tables(spark, source_dir, SOURCE_TABLES), warehouse(spark))


# Joins and keys --------------------------------------------------------------


def blocks_with_valid_stakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks with at least one non-NULL stake."""
    return quality.blocks_with_valid_stakes(_t(spark, source_dir, STAKES))


def facts_with_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment rows whose block has a valid stake."""
    return allocation.facts_with_owners(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def facts_without_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment rows whose block has no valid stake (they fall back to the state company)."""
    return allocation.facts_without_owners(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def blocks_without_investment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owned blocks with no positive investment row."""
    return quality.blocks_without_investment(_t(spark, source_dir, STAKES), _t(spark, source_dir, INVESTMENTS))


def unmatched_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys that match no stake row, with their near matches."""
    return quality.unmatched_fact_keys(_facts(spark, source_dir), _t(spark, source_dir, STAKES))


def nearest_known_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest known block of each fact key that no stake row has."""
    return matching.nearest_known_blocks(_facts(spark, source_dir), _t(spark, source_dir, STAKES))


def match_company_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that probably mean the same stake holder."""
    return matching.match_company_names(_t(spark, source_dir, STAKES))


def partner_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consortia: blocks linked through shared private holders."""
    return graph.partner_groups(_t(spark, source_dir, STAKES))


# Owners and data checks ------------------------------------------------------


def classify_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner class of every company name."""
    return quality.classify_owners(_t(spark, source_dir, STAKES))


def validate_stake_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks whose valid stakes do not add up to one."""
    return quality.validate_stake_sums(_t(spark, source_dir, STAKES))


def duplicate_stake_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies listed more than once in the same block."""
    return quality.duplicate_stake_rows(_t(spark, source_dir, STAKES))


def block_ownership_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per block: holders, state and private stake, ownership mix."""
    return quality.block_ownership_profile(_t(spark, source_dir, STAKES))


def ownership_mix_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks per ownership mix."""
    return quality.ownership_mix_summary(quality.block_ownership_profile(_t(spark, source_dir, STAKES)))


def company_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of one company that clean to the same name."""
    return quality.company_name_variants(_t(spark, source_dir, STAKES))


def quarantine_investment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropped investment rows with their reason, stored as
    ``inversion_detalle_quarantine``."""
    rows = quality.quarantine_investment_rows(_t(spark, source_dir, INVESTMENTS))
    return store.save_table(rows, warehouse(spark), "inversion_detalle_quarantine")


def reserve_category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reserve rows per category label as stored."""
    return quality.reserve_category_profile(_t(spark, source_dir, RESERVES))


def column_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column of the source tables."""
    return quality.column_null_counts(scan_source_tables(spark, source_dir, SOURCE_TABLES))


def year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per fact table and year, flagging years outside the reporting period."""
    return quality.year_coverage(_facts(spark, source_dir))


def restated_production_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production keys reported with different figures."""
    return quality.restated_production_rows(_t(spark, source_dir, PRODUCTION))


def late_published_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows published long after the period they describe."""
    return quality.late_published_rows(_facts(spark, source_dir))


def approx_distinct_companies_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of companies receiving investment per year."""
    return approx.approx_distinct_companies_by_year(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def approx_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive spend per year."""
    return approx.approx_spend_quantiles(_t(spark, source_dir, INVESTMENTS))


# Reports over the marts --------------------------------------------------------


def investment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly investment per owner class, 2015 to 2024 (stacked bars)."""
    return reports.investment_trend(_investment_mart(spark, source_dir))


def investment_shares_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each owner class's percentage of yearly investment."""
    return reports.investment_shares_by_year(_investment_mart(spark, source_dir))


def investment_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each class's investment against the calendar year before."""
    return reports.investment_yoy_change(_investment_mart(spark, source_dir))


def cumulative_investment_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of each class's investment."""
    return reports.cumulative_investment_by_class(_investment_mart(spark, source_dir))


def private_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of the private share of investment."""
    return reports.private_share_trend(_investment_mart(spark, source_dir))


def reserve_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each class's share of 2P oil and gas reserves in 2016 and 2024 (donuts)."""
    return reports.reserve_shares(_reserves_mart(spark, source_dir))


def reserve_share_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each class's reserve shares between 2016 and 2024."""
    return reports.reserve_share_shift(_reserves_mart(spark, source_dir))


def reconcile_investment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each year's investment goes, and what faulty stakes lose or count twice."""
    return reconcile.reconcile_investment_totals(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def reserve_share_shift_by_block(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each block contributed to the private reserve share's change from 2016 to 2024."""
    return reports.reserve_share_shift_by_block(_t(spark, source_dir, RESERVES), _t(spark, source_dir, STAKES))


def reserve_change_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each class's 2P reserves against the calendar year before."""
    return reports.reserve_change_by_class(_reserves_mart(spark, source_dir))


def investment_reserve_lag_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of the private investment share with next year's reserve share change."""
    return reports.investment_reserve_lag_correlation(
        _investment_mart(spark, source_dir), _reserves_mart(spark, source_dir)
    )


def reserve_replacement_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly oil reserve replacement rate per owner class."""
    return balance.reserve_replacement_rate(
        _t(spark, source_dir, RESERVES), _t(spark, source_dir, PRODUCTION), _t(spark, source_dir, STAKES)
    )


def top_blocks_by_reserves(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten blocks with the largest 2P oil reserves per year."""
    return reports.top_blocks_by_reserves(_t(spark, source_dir, RESERVES))


def top_private_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten private companies with the largest allocated investment per year."""
    return reports.top_private_investors(investment_by_company(spark, source_dir))


# Cleaning, names and files -------------------------------------------------


def sanitize_text_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stake table with every text cell folded to ASCII and stripped; missing
    text becomes ``nan`` as in a pandas-based conversion."""
    return cleaning.sanitize_text_columns(_t(spark, source_dir, STAKES), null_text="nan")


def derive_table_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """File and table names of the workbooks listed in the cell table."""
    files = (
        _t(spark, source_dir, WORKBOOK_CELLS)
        .select(F.col("archivo").alias("file_name"))
        .distinct()
        .where(F.col("file_name").endswith(".xlsx"))
    )
    return cleaning.derive_table_names(files)


def register_source_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the source tables as views under their names."""
    return _register_views(scan_source_tables(spark, source_dir, SOURCE_TABLES))


def stake_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the stake table as a CSV object and read it back under its
    declared schema."""
    path = session.shared_dir(spark, "csv", STAKES)
    csv_source.write_csv(_t(spark, source_dir, STAKES), path)
    return csv_source.read_csv(spark, path, SOURCE_SCHEMAS[STAKES])


def production_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly oil and gas production allocated to each holding company."""
    return marts.production_by_company(_t(spark, source_dir, PRODUCTION), _t(spark, source_dir, STAKES))


def budget_execution_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocated spend against allocated approved budget per owner class and year."""
    return marts.budget_execution_by_class(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def block_year_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, reserves, output and private stake per block and year."""
    facts = [_t(spark, source_dir, t) for t in (INVESTMENTS, RESERVES, PRODUCTION, STAKES)]
    return balance.block_year_panel(*facts)


def investment_per_barrel_added(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each owner class has invested since 2015 per barrel added to its reserves."""
    facts = [_t(spark, source_dir, t) for t in (INVESTMENTS, RESERVES, PRODUCTION, STAKES)]
    return balance.investment_per_barrel_added(*facts)


def production_decline_by_block(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted yearly decline of each block's oil output and the rate of the year ahead."""
    return balance.production_decline_by_block(_t(spark, source_dir, PRODUCTION))


def investment_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each monthly refresh added to the investment mart."""
    return balance.investment_revision_history(_t(spark, source_dir, INVESTMENTS), _t(spark, source_dir, STAKES))


def share_tables_by_name(spark: SparkSession, source_dir: str, dataset: str = "hydrocarbons") -> DataFrame:
    """Publish the source tables, load them under lasting names, and let another
    session build both marts from the names."""
    prefix = session.shared_dir(spark, "lake", dataset)
    publish_tables(scan_source_tables(spark, source_dir, SOURCE_TABLES), prefix)
    load_named_tables(spark, prefix, warehouse(spark), dataset)
    other = spark.newSession()
    build_named_marts(other, warehouse(spark), dataset)
    return describe_named_tables(other, dataset)
