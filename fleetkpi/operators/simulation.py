"""Simulator building blocks: statistics with their run and experiment, tag fields, slice labels."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.functions.expressions import json_kind, json_scalar, leading_year, parse_day, regexp_first, valid_json
from fleetkpi.sources.tables import SIM_KPI_COLUMNS, Tables

COMPLETED = "completed"
# Defaults of the slice label: the text after this prefix, its first token,
# and the label of a full replay.
THRESHOLD_PREFIX = "slice_hourly_(.*)"
THRESHOLD_TOKEN = "[^_]+"
THRESHOLD_DEFAULT = "100%"
DEFAULT_NAME_LIKE = "slice_%"
DEFAULT_MIN_YEAR = 2022


def sim_results(t: Tables, completed_only: bool = True, name_like: Optional[str] = None) -> DataFrame:
    """Statistics rows joined to their run and the run's experiment, with the experiment's tag fields.

    Tags are parsed before the join, once per experiment.
    Rows whose run or experiment is missing drop out. The experiment and run
    tables are small next to the statistics, so the planner is free to
    broadcast them once their size is known.
    """
    stats = t.sim_statistics
    runs = t.sim_runs.select(
        F.col("id").alias("_run_id"), "experiment_id", F.col("status_name").alias("run_status"))
    exps = t.sim_experiments.select(
        F.col("id").alias("_exp_id"), "name", F.col("status_name").alias("experiment_status"), "tags",
        *[value.alias(name) for name, value in tag_fields("tags").items()])
    if completed_only:
        runs = runs.where(F.col("run_status") == F.lit(COMPLETED))
        exps = exps.where(F.col("experiment_status") == F.lit(COMPLETED))
    if name_like is not None:
        exps = exps.where(F.col("name").like(name_like))
    joined = (
        stats.join(runs, stats["simulation_run_id"] == runs["_run_id"])
        .join(exps, F.col("experiment_id") == exps["_exp_id"])
    )
    return joined.drop("_run_id", "_exp_id")


def sim_results_view(t: Tables, completed_only: bool = True, name_like: Optional[str] = None) -> DataFrame:
    """The columns of ``sim_results`` as published."""
    return sim_results(t, completed_only, name_like).select(
        "simulation_run_id", "created_date", "experiment_id", "run_status", "name", "experiment_status", "tags")


def tag_fields(tags: Column | str = "tags") -> dict[str, Column]:
    """Simulated fleet, date text, parsed date and year from the JSON tags."""
    date_text = json_scalar(tags, "$.date")
    return {
        "fleet_id": json_scalar(tags, "$.fleet_id"),
        "experiment_date": date_text,
        "sim_date": parse_day(date_text, "yyyy-M-d"),
        "year": leading_year(date_text),
    }


def experiment_tags(experiments: DataFrame, min_year: Optional[int] = None) -> DataFrame:
    """Simulated fleet, date and year of each experiment."""
    f = tag_fields("tags")
    out = experiments.select("id", *[v.alias(k) for k, v in f.items()])
    if min_year is not None:
        out = out.where(F.col("year") >= F.lit(min_year))
    return out


def threshold_label(name: Column | str, prefix: str = THRESHOLD_PREFIX, token: str = THRESHOLD_TOKEN,
                    default: str = THRESHOLD_DEFAULT) -> Column:
    """Slice label: first ``token`` match inside what ``prefix`` captures, else ``default``."""
    captured = regexp_first(name, prefix, group=1)
    return F.coalesce(regexp_first(captured, token), F.lit(default))


def experiment_threshold(experiments: DataFrame, prefix: str = THRESHOLD_PREFIX, token: str = THRESHOLD_TOKEN,
                         default: str = THRESHOLD_DEFAULT) -> DataFrame:
    return experiments.select("id", "name", threshold_label("name", prefix, token, default).alias("threshold"))


def sim_kpis_seconds(t: Tables) -> DataFrame:
    """Completed runs' KPIs with simulated fleet and date; three durations rescaled minutes -> seconds."""
    r = sim_results(t, completed_only=True)
    return r.select(
        "simulation_run_id",
        "fleet_id",
        "experiment_date",
        "orders_delivered",
        (F.col("avg_delivery_time") * F.lit(60)).alias("avg_delivery_time"),
        (F.col("avg_bag_time") * F.lit(60)).alias("avg_bag_time"),
        (F.col("avg_time_to_pickup") * F.lit(60)).alias("avg_time_to_pickup"),
        "rider_hours",
        "avg_delivery_late",
        "rate_stack",
    )


def sim_kpis_by_name(t: Tables, name_like: str = DEFAULT_NAME_LIKE) -> DataFrame:
    """Every statistics column of completed runs whose experiment name matches ``name_like``."""
    r = sim_results(t, completed_only=True, name_like=name_like)
    return r.select("experiment_id", "name", *t.sim_statistics.columns)


def sim_dashboard_rows(t: Tables, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Completed statistics rows with tag fields, limited to tag years >= ``min_year``."""
    r = sim_results(t, completed_only=True)
    return r.select(
        "simulation_run_id",
        "fleet_id",
        "experiment_date",
        "year",
        *SIM_KPI_COLUMNS,
    ).where(F.col("year") >= F.lit(min_year))


TAG_FAILURE_REASONS = (
    "tags_null", "malformed", "no_fleet", "no_date", "date_not_scalar", "fleet_not_scalar", "date_unparsable",
)


def tag_parse_failures(experiments: DataFrame) -> DataFrame:
    """Experiments whose tags give no simulated fleet or date, with the first reason that applies."""
    parsed = valid_json("tags")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    fleet_kind = json_kind("tags", "$.fleet_id")
    date_kind = json_kind("tags", "$.date")
    f = tag_fields("tags")

    def non_scalar(kind: Column) -> Column:
        return kind.startswith("OBJECT") | kind.startswith("ARRAY")

    reason = (
        F.when(F.col("tags").isNull(), F.lit("tags_null"))
        .when(parsed.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("malformed"))
        .when(fleet_kind.isNull() | (fleet_kind == F.lit("VOID")), F.lit("no_fleet"))
        .when(date_kind.isNull() | (date_kind == F.lit("VOID")), F.lit("no_date"))
        .when(non_scalar(date_kind), F.lit("date_not_scalar"))
        .when(non_scalar(fleet_kind), F.lit("fleet_not_scalar"))
        .when(f["sim_date"].isNull(), F.lit("date_unparsable"))
    )
    failed = f["fleet_id"].isNull() | f["sim_date"].isNull()
    return experiments.where(failed).select("id", "name", "tags", reason.alias("reason"))


def experiment_catalog(t: Tables) -> DataFrame:
    """One row per experiment: tag fields, slice label and run/statistics counts by status."""
    stats_per_run = t.sim_statistics.groupBy("simulation_run_id").agg(F.count(F.lit(1)).alias("stat_rows"))
    runs = t.sim_runs.join(stats_per_run, t.sim_runs["id"] == stats_per_run["simulation_run_id"], "left")
    completed = F.col("status_name") == F.lit(COMPLETED)
    per_exp = runs.groupBy(F.col("experiment_id").alias("_exp_id")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(completed).alias("completed_runs"),
        F.coalesce(F.sum("stat_rows"), F.lit(0)).alias("statistics_rows"),
        F.count_if(completed & F.col("stat_rows").isNull()).alias("completed_without_statistics"),
    )
    f = tag_fields("tags")
    e = t.sim_experiments.select(
        "id", "name", "status_name", f["fleet_id"].alias("fleet_id"), f["sim_date"].alias("sim_date"),
        threshold_label("name").alias("threshold"))
    out = e.join(per_exp, e["id"] == per_exp["_exp_id"], "left").drop("_exp_id")
    counts = ["runs", "completed_runs", "statistics_rows", "completed_without_statistics"]
    return out.select(
        "id", "name", "status_name", "fleet_id", "sim_date", "threshold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


SUMMARY_COLUMNS = (
    "orders_delivered", "utr", "avg_delivery_time", "avg_bag_time", "avg_time_to_pickup",
    "rider_hours", "rate_stack", "pct_customer_late", "logistics_index",
)


def sim_fleet_day_summary(t: Tables) -> DataFrame:
    """Completed simulator results averaged per simulated fleet and date."""
    r = sim_results(t, completed_only=True)
    rows = r.select("simulation_run_id", "fleet_id", "sim_date", *SUMMARY_COLUMNS)
    rows = rows.where(F.col("fleet_id").isNotNull() & F.col("sim_date").isNotNull())
    return rows.groupBy("fleet_id", "sim_date").agg(
        F.count_distinct("simulation_run_id").alias("runs"),
        F.count(F.lit(1)).alias("statistics_rows"),
        *[F.avg(c).alias(f"mean_{c}") for c in SUMMARY_COLUMNS],
    )
