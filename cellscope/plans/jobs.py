"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (reports, typed tables, maintained tables) write under the
session's shared folder (see ``cellscope.plans.workspace``) and return what
they wrote, read back.  Ages are computed on ``AS_OF`` (2018-06-01), the
as-of date of the published reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.operators import network, profile, quality, radio, sequences, signalling, subscribers, survey, traffic
from cellscope.operators.categories import ALL, CATEGORIES
from cellscope.operators.settings import ProfileSettings
from cellscope.operators.subscribers import AS_OF
from cellscope.plans import reports
from cellscope.plans.workspace import work_path
from cellscope.sources.readers import read_table, register_views, table_path


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name), name)


# Cell KPIs ---------------------------------------------------------------

def gsm_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, root, "reports", "kpi_2g")
    reports.write_gsm_report(_t(spark, root, "gsm_counters"), path)
    return reports.read_report(spark, path, reports.GSM_REPORT)


def wcdma_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, root, "reports", "kpi_3g")
    reports.write_wcdma_report(_t(spark, root, "wcdma_counters"), path)
    return reports.read_report(spark, path, reports.WCDMA_REPORT)


def lte_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, root, "reports", "kpi_4g")
    reports.write_lte_report(_t(spark, root, "lte_counters"), path)
    return reports.read_report(spark, path, reports.LTE_REPORT)


def csv_report_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The 4G report written as one sorted CSV file in a folder of its own and
    read back with its declared schema."""
    path = work_path(spark, root, "reports", "roundtrip_4g")
    reports.write_lte_report(_t(spark, root, "lte_counters"), path)
    return reports.read_report(spark, path, reports.LTE_REPORT)


def gsm_kpis(spark: SparkSession, root: str) -> DataFrame:
    return network.gsm_kpis(_t(spark, root, "gsm_counters"))


def wcdma_kpis(spark: SparkSession, root: str) -> DataFrame:
    return network.wcdma_kpis(_t(spark, root, "wcdma_counters"))


def lte_kpis(spark: SparkSession, root: str) -> DataFrame:
    return network.lte_kpis(_t(spark, root, "lte_counters"))


def gsm_kpis_daily(spark: SparkSession, root: str) -> DataFrame:
    return network.gsm_kpis_daily(_t(spark, root, "gsm_counters"))


def lte_kpis_hourly(spark: SparkSession, root: str) -> DataFrame:
    return network.lte_kpis_hourly(_t(spark, root, "lte_counters"))


def enb_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    return network.enb_kpi_rollup(_t(spark, root, "lte_counters"))


def lte_kpi_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return network.lte_kpi_day_over_day(_t(spark, root, "lte_counters"))


def worst_lte_cells(spark: SparkSession, root: str) -> DataFrame:
    return network.worst_lte_cells(_t(spark, root, "lte_counters"))


def cell_kpi_alarms(spark: SparkSession, root: str) -> DataFrame:
    return network.cell_kpi_alarms(_t(spark, root, "lte_counters"))


def lte_kpis_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    return network.lte_kpis_by_scenario(_t(spark, root, "lte_counters"), _t(spark, root, "sites"))


def counter_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return network.counter_anomalies(_t(spark, root, "gsm_counters"),
                                     _t(spark, root, "wcdma_counters"),
                                     _t(spark, root, "lte_counters"))


# Subscribers and billing -------------------------------------------------

def latest_contract(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.latest_contract(_t(spark, root, "contracts"))


def subscriber_age(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.subscriber_age(_t(spark, root, "contracts"), AS_OF)


def subscriber_attributes(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.subscriber_attributes(_t(spark, root, "contracts"), AS_OF)


def billing_summary(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.billing_summary(_t(spark, root, "billing"))


def revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.revenue_by_plan(_t(spark, root, "contracts"), _t(spark, root, "billing"))


def spend_tier_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.spend_tier_by_age_band(_t(spark, root, "contracts"),
                                              _t(spark, root, "billing"), AS_OF)


def subscriber_churn_signals(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.subscriber_churn_signals(_t(spark, root, "contracts"),
                                                _t(spark, root, "billing"))


def unprofiled_traffic(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.unprofiled_traffic(_t(spark, root, "contracts"), _t(spark, root, "billing"),
                                          _t(spark, root, "http_records"),
                                          _t(spark, root, "signalling"))


# Radio -------------------------------------------------------------------

def radio_quality(spark: SparkSession, root: str) -> DataFrame:
    return radio.radio_quality(_t(spark, root, "measurements"), _t(spark, root, "sites"))


def cell_radio_quality(spark: SparkSession, root: str) -> DataFrame:
    return radio.cell_radio_quality(_t(spark, root, "measurements"), _t(spark, root, "sites"))


def coverage_grid(spark: SparkSession, root: str) -> DataFrame:
    return radio.coverage_grid(_t(spark, root, "measurements"))


def site_type_quality(spark: SparkSession, root: str) -> DataFrame:
    return radio.site_type_quality(_t(spark, root, "measurements"), _t(spark, root, "sites"))


def subscriber_home_cell(spark: SparkSession, root: str) -> DataFrame:
    return radio.subscriber_home_cell(_t(spark, root, "measurements"))


def duplicate_sites(spark: SparkSession, root: str) -> DataFrame:
    return radio.duplicate_sites(_t(spark, root, "sites"))


def rsrp_quantiles_by_cell(spark: SparkSession, root: str) -> DataFrame:
    return radio.rsrp_quantiles_by_cell(_t(spark, root, "measurements"))


def approx_cell_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return radio.approx_cell_subscribers(_t(spark, root, "measurements"))


def site_position_check(spark: SparkSession, root: str) -> DataFrame:
    return radio.site_position_check(_t(spark, root, "measurements"), _t(spark, root, "sites"))


def roaming_cells(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables of a region of several cities."""
    return radio.roaming_cells(read_table(spark, table_path(root, "regional_measurements"), "measurements"),
                               read_table(spark, table_path(root, "regional_sites"), "sites"))


# Signalling --------------------------------------------------------------

def drop_app_context(spark: SparkSession, root: str) -> DataFrame:
    return sequences.drop_app_context(_t(spark, root, "signalling"), _t(spark, root, "http_records"))


def connection_drops(spark: SparkSession, root: str) -> DataFrame:
    return signalling.connection_drops(_t(spark, root, "signalling"), _t(spark, root, "sites"))


def connection_drops_blank(spark: SparkSession, root: str) -> DataFrame:
    return signalling.connection_drops(_t(spark, root, "signalling"), _t(spark, root, "sites"),
                                       missing="blank")


def scenario_drops(spark: SparkSession, root: str) -> DataFrame:
    return signalling.connection_drops(_t(spark, root, "signalling"), _t(spark, root, "sites"),
                                       scenario_only=True)


def drop_hotspot_cells(spark: SparkSession, root: str) -> DataFrame:
    return signalling.drop_hotspot_cells(_t(spark, root, "signalling"), _t(spark, root, "sites"))


def release_cause_mix(spark: SparkSession, root: str) -> DataFrame:
    return signalling.release_cause_mix(_t(spark, root, "signalling"))


def multi_sim_numbers(spark: SparkSession, root: str) -> DataFrame:
    return signalling.multi_sim_numbers(_t(spark, root, "signalling"))


def imsi_msisdn_map(spark: SparkSession, root: str) -> DataFrame:
    return signalling.imsi_msisdn_map(_t(spark, root, "signalling"))


def radio_identity_link(spark: SparkSession, root: str) -> DataFrame:
    return profile.radio_identity_link(_t(spark, root, "signalling"),
                                       _t(spark, root, "measurements"), _t(spark, root, "sites"))


# Web traffic -------------------------------------------------------------

def traffic_features(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_features(_t(spark, root, "http_records"))


def traffic_features_blank(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_features(_t(spark, root, "http_records"), missing="blank")


def download_quality(spark: SparkSession, root: str) -> DataFrame:
    return traffic.download_quality(_t(spark, root, "http_records"))


def http_experience(spark: SparkSession, root: str) -> DataFrame:
    return traffic.http_experience(_t(spark, root, "http_records"))


def tcp_experience(spark: SparkSession, root: str) -> DataFrame:
    return traffic.tcp_experience(_t(spark, root, "http_records"))


def app_category_usage(spark: SparkSession, root: str) -> DataFrame:
    return traffic.app_category_usage(_t(spark, root, "http_records"))


def app_category_exclusive(spark: SparkSession, root: str) -> DataFrame:
    return traffic.app_category_usage(_t(spark, root, "http_records"), exclusive=True)


def app_category_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return traffic.app_category_by_hour(_t(spark, root, "http_records"))


def app_traffic_volume(spark: SparkSession, root: str) -> DataFrame:
    return traffic.app_traffic_volume(_t(spark, root, "http_records"))


def device_mix(spark: SparkSession, root: str) -> DataFrame:
    return traffic.device_mix(_t(spark, root, "http_records"))


def top_hosts_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_hosts_by_volume(_t(spark, root, "http_records"))


def subscriber_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return traffic.subscriber_daily_usage(_t(spark, root, "http_records"))


def subscriber_cell_footprint(spark: SparkSession, root: str) -> DataFrame:
    return traffic.subscriber_cell_footprint(_t(spark, root, "http_records"))


def hospital_web_experience(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hospital_web_experience(_t(spark, root, "http_records"), _t(spark, root, "sites"))


def late_record_counts(spark: SparkSession, root: str) -> DataFrame:
    return traffic.late_record_counts(_t(spark, root, "http_records"))


def latency_quantiles_by_app(spark: SparkSession, root: str) -> DataFrame:
    return traffic.latency_quantiles_by_app(_t(spark, root, "http_records"))


def approx_daily_active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_daily_active_subscribers(_t(spark, root, "http_records"))


def cell_busy_hour(spark: SparkSession, root: str) -> DataFrame:
    return traffic.cell_busy_hour(_t(spark, root, "http_records"))


def app_category_share_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return profile.app_category_share_by_plan(_t(spark, root, "contracts"),
                                              _t(spark, root, "http_records"))


def cell_move_flows(spark: SparkSession, root: str) -> DataFrame:
    return sequences.cell_move_flows(_t(spark, root, "http_records"))


def slow_download_cells(spark: SparkSession, root: str) -> DataFrame:
    return traffic.slow_download_cells(_t(spark, root, "http_records"))


# Profile -----------------------------------------------------------------

#: A market with its own service codes, slower targets and campuses in view.
CAMPUS_SETTINGS = ProfileSettings(
    pay_apps=(9, 17), im_apps=(1, 3), large_bytes=100_000, slow_rate=250_000, spend_threshold=80,
    signal_bands=(-110.0, -100.0), scenario="高校",
    categories={"news": CATEGORIES["news"] | {4: ALL}, "video": CATEGORIES["video"] | {15: (1, 2)}})


def _profile(spark: SparkSession, root: str, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    return profile.subscriber_profile(
        _t(spark, root, "contracts"), _t(spark, root, "billing"), _t(spark, root, "http_records"),
        _t(spark, root, "signalling"), _t(spark, root, "measurements"), _t(spark, root, "sites"),
        as_of=AS_OF, settings=settings)


def subscriber_profile(spark: SparkSession, root: str) -> DataFrame:
    return _profile(spark, root)


def subscriber_profile_report(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, root, "reports", "profile")
    reports.write_profile_report(_profile(spark, root), path)
    return reports.read_report(spark, path, reports.PROFILE_REPORT)


def subscriber_profile_custom(spark: SparkSession, root: str) -> DataFrame:
    """The profile report under CAMPUS_SETTINGS instead of the built-in codes and limits."""
    path = work_path(spark, root, "reports", "profile_campus")
    reports.write_profile_report(_profile(spark, root, CAMPUS_SETTINGS), path)
    return reports.read_report(spark, path, reports.PROFILE_REPORT)


def feature_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    return profile.feature_fill_rates(_profile(spark, root))


def nightly_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports.nightly_reports(spark, root, work_path(spark, root, "nightly"))


CELL_PAIRING_SQL = """
SELECT m.eci, count(*) AS paired_rows, count(s.eci) AS listed_pairs
FROM measurements m LEFT JOIN sites s ON m.eci = s.eci
GROUP BY m.eci
"""


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """The inputs as named views, queried with SQL: per serving cell, the
    measurement samples and how many cell-list rows each sample pairs with."""
    register_views({n: _t(spark, root, n) for n in ("measurements", "sites")})
    return spark.sql(CELL_PAIRING_SQL)


# Survey and data quality -------------------------------------------------

def promoter_score_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return survey.promoter_score_by_plan(_t(spark, root, "survey_responses"),
                                         _t(spark, root, "contracts"))


def promoter_score_by_drops(spark: SparkSession, root: str) -> DataFrame:
    return survey.promoter_score_by_drops(_t(spark, root, "survey_responses"),
                                          _t(spark, root, "signalling"), _t(spark, root, "sites"))


def promoter_score_by_experience(spark: SparkSession, root: str) -> DataFrame:
    return survey.promoter_score_by_experience(_t(spark, root, "survey_responses"), _profile(spark, root))


def record_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_quality_report(_t(spark, root, "http_records"),
                                         _t(spark, root, "signalling"),
                                         _t(spark, root, "measurements"))


def promoter_drivers(spark: SparkSession, root: str) -> DataFrame:
    return survey.promoter_drivers(_t(spark, root, "survey_responses"), _profile(spark, root))


def nightly_input_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.nightly_input_check({name: _t(spark, root, name) for name in reports.NIGHTLY_INPUTS})
