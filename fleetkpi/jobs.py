"""One entry point per report: ``job(spark, root)`` runs it over whole tables.

``root`` is the folder holding one Parquet dataset per table
(``<root>/<table>.parquet``). Every job covers all fleets, all order days
and all simulation days, with the default parameters of its report; call
the functions of ``fleetkpi.plans`` and ``fleetkpi.operators`` directly for
narrower scopes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetkpi.operators import distance_limits
from fleetkpi.operators import production as prod
from fleetkpi.operators import quality
from fleetkpi.operators import simulation as sim
from fleetkpi.operators import windows as win
from fleetkpi.plans import confidence, peak_load, reports, store
from fleetkpi.session import shared_dir
from fleetkpi.sources.tables import Tables
from fleetkpi.streaming import corrections, live


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.load(spark, root)


def _work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job, inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


# ---------------------------------------------------------------- production

def preorder_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.preorder_share(_tables(spark, root))


def preorder_share_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    return reports.preorder_share_by_fleet(_tables(spark, root))


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return prod.order_facts(t.fleet_orders, t.delivery_outliers)


def flatten_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return prod.flatten_deliveries(_tables(spark, root).fleet_orders)


def clean_distances(spark: SparkSession, root: str) -> DataFrame:
    return prod.clean_distances(_tables(spark, root).delivery_outliers)


def working_hours(spark: SparkSession, root: str) -> DataFrame:
    return prod.working_hours(_tables(spark, root).working_minutes)


def completed_delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    return prod.completed_delivery_kpis(_tables(spark, root).fleet_orders)


def delivery_lateness(spark: SparkSession, root: str) -> DataFrame:
    return prod.delivery_lateness(_tables(spark, root).fleet_orders)


def stacked_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    return prod.stacked_delivery_counts(_tables(spark, root).fleet_orders)


def pickup_distance(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return prod.pickup_distance(t.fleet_orders, t.delivery_outliers)


def fleet_day_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.fleet_day_kpis(_tables(spark, root))


def late_order_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_order_share(_tables(spark, root))


def utilisation_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.utilisation_kpis(_tables(spark, root))


def fleet_day_completed_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.fleet_day_completed_volume(_tables(spark, root))


def clean_distance_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.clean_distance_kpis(_tables(spark, root))


def pickup_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return reports.pickup_punctuality(_tables(spark, root))


def pickup_waiting_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.pickup_waiting_profile(_tables(spark, root))


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_kpis(_tables(spark, root))


def delivery_kpis_all_fleets(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_kpis(_tables(spark, root), keep_empty=True)


def delivery_kpis_windowed_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_kpis_windowed_day(_tables(spark, root))


def delivery_kpis_windowed(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_kpis_windowed(_tables(spark, root))


def hourly_peak_load(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return peak_load.hourly_peak_load(t.fleet_orders, t.working_minutes)


def delivery_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_time_percentiles(_tables(spark, root))


# ---------------------------------------------------------------- data quality

def missing_distance_checks(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return distance_limits.missing_distance_checks(t.fleet_orders, t.delivery_outliers)


def order_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_quality_report(_tables(spark, root).fleet_orders)


def duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_orders(_tables(spark, root).fleet_orders)


def outlier_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.outlier_coverage(t.fleet_orders, t.delivery_outliers)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_tables(spark, root))


# ---------------------------------------------------------------- simulator

def sim_results(spark: SparkSession, root: str) -> DataFrame:
    return sim.sim_results_view(_tables(spark, root))


def experiment_tags(spark: SparkSession, root: str) -> DataFrame:
    return sim.experiment_tags(_tables(spark, root).sim_experiments)


def experiment_threshold(spark: SparkSession, root: str) -> DataFrame:
    return sim.experiment_threshold(_tables(spark, root).sim_experiments)


def tag_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return sim.tag_parse_failures(_tables(spark, root).sim_experiments)


def experiment_catalog(spark: SparkSession, root: str) -> DataFrame:
    return sim.experiment_catalog(_tables(spark, root))


def sim_kpis_seconds(spark: SparkSession, root: str) -> DataFrame:
    return sim.sim_kpis_seconds(_tables(spark, root))


def sim_kpis_by_name(spark: SparkSession, root: str) -> DataFrame:
    return sim.sim_kpis_by_name(_tables(spark, root))


def sim_fleet_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return sim.sim_fleet_day_summary(_tables(spark, root))


# ---------------------------------------------------------------- production beside simulation

def prod_vs_sim(spark: SparkSession, root: str) -> DataFrame:
    return reports.prod_vs_sim(_tables(spark, root))


def error_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.error_dashboard(_tables(spark, root))


def multi_day_error_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.multi_day_error_dashboard(_tables(spark, root))


def prod_sim_kpi_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.prod_sim_kpi_gaps(_tables(spark, root))


def kpi_gap_confidence(spark: SparkSession, root: str) -> DataFrame:
    return confidence.kpi_gap_confidence(_tables(spark, root))


def sim_prod_calibration(spark: SparkSession, root: str) -> DataFrame:
    return reports.sim_prod_calibration(_tables(spark, root))


# ---------------------------------------------------------------- replay windows

def run_windows(spark: SparkSession, root: str) -> DataFrame:
    return win.run_windows(_tables(spark, root))


def run_start_dates(spark: SparkSession, root: str) -> DataFrame:
    return win.run_start_dates(_tables(spark, root))


def experiment_windows(spark: SparkSession, root: str) -> DataFrame:
    return win.experiment_windows(_tables(spark, root))


def orders_in_windows(spark: SparkSession, root: str) -> DataFrame:
    return win.orders_in_windows(_tables(spark, root))


def working_in_windows(spark: SparkSession, root: str) -> DataFrame:
    return win.working_in_windows(_tables(spark, root))


def windows_crossing_midnight(spark: SparkSession, root: str) -> DataFrame:
    return win.windows_crossing_midnight(_tables(spark, root))


def partial_run_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.partial_run_kpis(_tables(spark, root))


def partial_run_kpis_full_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.partial_run_kpis(_tables(spark, root), full_span=True)


def run_level_partial_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.partial_run_kpis(_tables(spark, root), per_run=True)


def approx_window_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_window_orders(_tables(spark, root))


def slice_lateness(spark: SparkSession, root: str) -> DataFrame:
    return reports.slice_lateness(_tables(spark, root))


def replay_time_errors(spark: SparkSession, root: str) -> DataFrame:
    return reports.replay_time_errors(_tables(spark, root))


def slice_threshold_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return reports.slice_threshold_accuracy(_tables(spark, root))


def partial_prod_vs_sim(spark: SparkSession, root: str) -> DataFrame:
    return reports.partial_prod_vs_sim(_tables(spark, root))


def slice_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.slice_coverage(_tables(spark, root))


def completion_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.completion_rate(_tables(spark, root))


# ---------------------------------------------------------------- stored and streaming

def fleet_day_kpis_store(spark: SparkSession, root: str) -> DataFrame:
    """Merge every order day into a fresh stored table, a week per run, and read it back."""
    t = _tables(spark, root)
    days = win.collect_days(t.fleet_orders.select("created_date").union(t.working_minutes.select("created_date")),
                            "created_date")
    return store.run_daily(t, _work_folder(spark, "fleet_day_kpis_store"), store.day_batches(days))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write every order once, in its current version, and read its key figures back."""
    path = f"{_work_folder(spark, 'current_orders')}/table"
    return store.write_current_orders(_tables(spark, root).fleet_orders, path)


def live_fleet_day_volume(spark: SparkSession, root: str) -> DataFrame:
    folder = _work_folder(spark, "live_fleet_day_volume")
    return live.run_fleet_day_volume(spark, f"{root.rstrip('/')}/fleet_orders.parquet", f"{folder}/table",
                                     f"{folder}/checkpoint")


def live_run_windows(spark: SparkSession, root: str) -> DataFrame:
    folder = _work_folder(spark, "live_run_windows")
    t = _tables(spark, root)
    return live.run_live_windows(spark, f"{root.rstrip('/')}/sim_deliveries.parquet", t.fleet_orders,
                                 f"{folder}/table", f"{folder}/checkpoint")


def live_corrected_kpis(spark: SparkSession, root: str) -> DataFrame:
    folder = _work_folder(spark, "live_corrected_kpis")
    return corrections.run_corrected_kpis(spark, f"{root.rstrip('/')}/fleet_orders.parquet", f"{folder}/table",
                                          f"{folder}/checkpoint")
