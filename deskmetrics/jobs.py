"""Runnable jobs: each takes a Spark session and the folder holding the source
tables, runs one report or load end to end, and returns its result.

Jobs that publish a table write it under the session's shared folder (see
``deskmetrics.session.shared_dir``) and return the table as read back, so
the caller sees what a downstream reader would see.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import ntz_literal
from deskmetrics.operators import breakdowns as B
from deskmetrics.operators import dashboard as D
from deskmetrics.operators import quality as Q
from deskmetrics.operators import reports as REP
from deskmetrics.operators import history as H
from deskmetrics.operators import duration_sketches as K
from deskmetrics.operators import durations as T
from deskmetrics.operators import forecast as FC
from deskmetrics.operators import sla_model as M
from deskmetrics.operators import ticket_patterns as P
from deskmetrics.operators.daily import daily_counts
from deskmetrics.operators.daily import daily_kpis as build_daily
from deskmetrics.operators.groups import group_leaderboard as leaderboard
from deskmetrics.operators.groups import group_performance as build_groups
from deskmetrics.operators.groups import top_groups as first_page
from deskmetrics.operators.staging import stage_incidents as build_staged
from deskmetrics.operators.staging import staging_rejects as build_rejects
from deskmetrics.operators.suggestions import resolution_suggestions as suggest
from deskmetrics.operators.summary import incident_summary as build_incidents
from deskmetrics.rules import DEFAULT_AS_OF
from deskmetrics.session import job_dir, shared_dir
from deskmetrics.plans import incremental as INC
from deskmetrics.plans import dashboard_refresh as DR
from deskmetrics.plans.publish import publish_tables
from deskmetrics.plans.refresh import daily_refresh as run_daily_refresh
from deskmetrics.sources import csv_records as CSV
from deskmetrics.streaming import alerts as A
from deskmetrics.streaming import tickets as S
from deskmetrics.sources import exports as X
from deskmetrics.sources import workbooks as W
from deskmetrics.sources.handoff import load_raw, replace_table, write_csv, write_report_csv


# --- shared derivations ---------------------------------------------------
# Every call builds its plan anew, so it sees the files that are there by then.

def raw_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.raw_tickets(spark, folder)


def staged_table(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_staged(raw_table(spark, folder), as_of)


def incident_table(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_incidents(staged_table(spark, folder, as_of), as_of)


def daily_table(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_daily(incident_table(spark, folder, as_of), as_of)


def group_table(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                with_percentiles: bool = True) -> DataFrame:
    return build_groups(incident_table(spark, folder, as_of), as_of, with_percentiles=with_percentiles)


def daily_count_table(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily table without percentile columns, for reports that do not show them."""
    return daily_counts(incident_table(spark, folder, as_of), as_of)


# --- models ---------------------------------------------------------------

def stage_incidents(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staged rows, exposed to SQL as the ``staged_incidents`` view (not stored)."""
    staged = staged_table(spark, folder, as_of)
    staged.createOrReplaceTempView("staged_incidents")
    return staged


def incident_summary(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The incident table, replaced in full and read back."""
    path = os.path.join(job_dir(spark, "incident_summary", folder), "incidents")
    return replace_table(incident_table(spark, folder, as_of), path)


def daily_kpis(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily table, replaced in full; rows newest date first."""
    path = os.path.join(job_dir(spark, "daily_kpis", folder), "daily")
    return replace_table(daily_table(spark, folder, as_of), path).orderBy(
        F.col("created_date").desc())


def group_performance(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The group table, replaced in full; rows by volume descending."""
    path = os.path.join(job_dir(spark, "group_performance", folder), "groups")
    return replace_table(group_table(spark, folder, as_of), path).orderBy(
        F.col("total_assigned_incidents").desc(), F.col("assignment_group").asc()
    )


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows staging drops, written to a quarantine table and read back."""
    path = os.path.join(job_dir(spark, "staging_rejects", folder), "rejects")
    return replace_table(build_rejects(raw_table(spark, folder)), path)


# --- direct queries on the marts ---------------------------------------------

def recent_daily_volume(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each creation date's volume and SLA compliance, newest first."""
    return daily_count_table(spark, folder, as_of).select(
        "created_date", "total_incidents", "sla_compliance_pct"
    ).orderBy(F.col("created_date").desc())


def group_leaderboard(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return leaderboard(group_table(spark, folder, as_of, with_percentiles=False))


def top_groups(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return first_page(group_table(spark, folder, as_of, with_percentiles=False))


# --- reports over the raw and staged tables -------------------------------------

def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly table, written in full; rows by month ascending."""
    path = os.path.join(job_dir(spark, "monthly_summary", folder), "monthly")
    return replace_table(REP.monthly_summary(raw_table(spark, folder)), path).orderBy(
        F.col("ticket_month").asc_nulls_first()
    )


def resolution_by_category_priority(spark: SparkSession, folder: str) -> DataFrame:
    return REP.resolution_by_category_priority(raw_table(spark, folder))


def closure_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return REP.closure_rate_by_group(raw_table(spark, folder))


def _published_breakdown(spark: SparkSession, folder: str, df: DataFrame, job: str, headers: list[str]) -> DataFrame:
    """Write a published breakdown file and return the rows in their published order."""
    path = os.path.join(job_dir(spark, job, folder), f"{job}.csv")
    table = replace_table(df, os.path.join(os.path.dirname(path), "table"))
    ordered = table.orderBy(F.col("count").desc(), F.col(table.columns[0]).asc_nulls_last())
    write_report_csv(ordered, path, headers)
    return ordered


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _published_breakdown(spark, folder, REP.category_breakdown(raw_table(spark, folder)),
                                "category_breakdown", ["Category", "Count", "Percentage"])


def priority_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _published_breakdown(spark, folder, REP.priority_breakdown(raw_table(spark, folder)),
                                "priority_breakdown", ["Priority", "Count", "Percentage"])


def dataset_summary(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    path = os.path.join(job_dir(spark, "dataset_summary", folder), "dataset_summary.csv")
    table = replace_table(REP.dataset_summary(staged_table(spark, folder, as_of)),
                          os.path.join(os.path.dirname(path), "table"))
    write_report_csv(table, path, ["Metric", "Value"])
    return table


def open_ticket_aging(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return REP.open_ticket_aging(incident_table(spark, folder, as_of))


# --- dashboard charts ---------------------------------------------------------
# Every chart takes the dashboard's filters.  ``dates`` narrows all charts.  Priority levels, categories and
# clicked values (see ``selected_incidents``) narrow those of tickets; those of daily figures show every ticket.

def _ticket_chart(chart: Callable[..., DataFrame], spark: SparkSession, folder: str, as_of: datetime,
                  dates: D.Dates = D.DEFAULT_DATES, **selection) -> DataFrame:
    return chart(D.selected_incidents(incident_table(spark, folder, as_of), **selection), as_of, dates=dates)


def _daily_chart(chart: Callable[..., DataFrame], spark: SparkSession, folder: str, as_of: datetime,
                 dates: D.Dates = D.DEFAULT_DATES, levels=None, categories=None, clicked=None) -> DataFrame:
    return chart(daily_count_table(spark, folder, as_of), as_of, dates=dates)


def volume_trend(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _daily_chart(D.volume_trend, spark, folder, as_of, **filters)


def sla_headline(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _daily_chart(D.sla_headline, spark, folder, as_of, **filters)


def fcr_headline(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _daily_chart(D.fcr_headline, spark, folder, as_of, **filters)


def weekly_sla_trend(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _daily_chart(D.weekly_sla_trend, spark, folder, as_of, **filters)


def priority_distribution(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _ticket_chart(D.priority_distribution, spark, folder, as_of, **filters)


def category_distribution(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _ticket_chart(D.category_distribution, spark, folder, as_of, **filters)


def resolution_histogram(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _ticket_chart(D.resolution_histogram, spark, folder, as_of, **filters)


def hourly_pattern(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _ticket_chart(D.hourly_pattern, spark, folder, as_of, **filters)


def aging_distribution(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _ticket_chart(D.aging_distribution, spark, folder, as_of, **filters)


def close_code_distribution(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _ticket_chart(D.close_code_distribution, spark, folder, as_of, **filters)


def business_hours_split(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, **filters) -> DataFrame:
    return _ticket_chart(D.business_hours_split, spark, folder, as_of, **filters)


def saved_filter_counts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    filters = X.read_table(spark, folder, "saved_filters")
    return D.saved_filter_counts(filters, incident_table(spark, folder, as_of), as_of)


# --- data quality -------------------------------------------------------------

def extract_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_exports(X.ticket_rows(spark, folder))


def row_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.row_profile(extract_table(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    sheet = X.raw_sheet_rows(X.ticket_rows(spark, folder))
    return Q.null_profile(sheet, Q.EXTRACT_PROFILE_COLUMNS)


def raw_data_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of repeated numbers and outlier durations; logs warnings, never fails."""
    result = Q.raw_data_checks(extract_table(spark, folder))
    row = result.first()
    Q.warn_on_raw_checks(row)
    return spark.createDataFrame([row], result.schema)


def duplicate_number_detail(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_number_detail(extract_table(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.domain_violations(raw_table(spark, folder))


def validate_sla(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return Q.validate_sla(staged_table(spark, folder, as_of))


def refresh_tables(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                   job: str = "refresh_tables") -> dict[str, DataFrame]:
    """The tables of one refresh.  The incident, daily and group tables are stored;
    raw and staged rows are plain projections of the source and are read from it."""
    out = job_dir(spark, job, folder)
    raw = raw_table(spark, folder)
    staged = build_staged(raw, as_of)
    incidents = replace_table(build_incidents(staged, as_of), os.path.join(out, "incidents"))
    return {
        "raw": raw,
        "staged": staged,
        "incidents": incidents,
        "daily": replace_table(build_daily(incidents, as_of), os.path.join(out, "daily")),
        "groups": replace_table(build_groups(incidents, as_of), os.path.join(out, "groups")),
    }


def reconcile_counts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Row counts of the refresh's tables; percentiles and texts play no part in them."""
    incidents = incident_table(spark, folder, as_of)
    return Q.reconcile_counts(staged_table(spark, folder, as_of), incidents, daily_counts(incidents, as_of),
                              build_groups(incidents, as_of, with_percentiles=False))


def quality_report(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                   strict: bool = False) -> DataFrame:
    """The 36 assertions over one refresh's tables; raises only in strict mode."""
    report = Q.quality_report(refresh_tables(spark, folder, as_of, "quality_report"))
    rows = report.collect()
    Q.enforce(rows, strict)
    return spark.createDataFrame(rows, report.schema)


# --- further breakdowns ---------------------------------------------------------

def group_daily_kpis(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.group_daily_kpis(incident_table(spark, folder, as_of))


def group_monthly_scorecard(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.group_monthly_scorecard(incident_table(spark, folder, as_of))


def priority_category_sla(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.priority_category_sla(incident_table(spark, folder, as_of))


def business_service_summary(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.business_service_summary(incident_table(spark, folder, as_of))


def agent_workload(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.agent_workload(incident_table(spark, folder, as_of))


def configuration_item_hotspots(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.configuration_item_hotspots(staged_table(spark, folder, as_of))


def caller_repeat_contacts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.caller_repeat_contacts(staged_table(spark, folder, as_of))


def weekday_hour_heatmap(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.weekday_hour_heatmap(incident_table(spark, folder, as_of))


def backlog_by_group_age(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.backlog_by_group_age(incident_table(spark, folder, as_of))


def approx_daily_distinct_tickets(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.approx_daily_distinct_tickets(staged_table(spark, folder, as_of))


def approx_daily_resolution_percentiles(spark: SparkSession, folder: str,
                                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.approx_daily_resolution_percentiles(incident_table(spark, folder, as_of))


def approx_group_resolution_percentiles(spark: SparkSession, folder: str,
                                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return B.approx_group_resolution_percentiles(incident_table(spark, folder, as_of))


# --- extract and load ---------------------------------------------------------

def extract_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Data rows of every export with hours; writes the CSV hand-off and logs its profile."""
    extract = extract_table(spark, folder)
    out = job_dir(spark, "extract_exports", folder)
    write_csv(extract, os.path.join(out, "handoff"))
    Q.log_extract_profile(extract, X.raw_sheet_rows(X.ticket_rows(spark, folder)), Q.EXTRACT_PROFILE_COLUMNS)
    return extract


def workbook_files_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticket rows read from the workbooks themselves.

    Workbooks that can't be read, and files whose rows differ from the sheet
    rows in ``ticket_rows``, are listed in the tables ``unreadable`` and
    ``differences`` beside the result.
    """
    out = job_dir(spark, "workbook_files_extract", folder)
    files = X.read_table(spark, folder, "workbook_files")
    read = replace_table(W.read_workbooks(files), os.path.join(out, "read"))
    rows = read.where("problem is null").drop("problem")
    unreadable = replace_table(read.where("problem is not null").select("export_file", "problem"), os.path.join(out, "unreadable"))
    delivered = extract_table(spark, folder).join(files.select(F.col("file_name").alias("export_file")), "export_file", "left_semi")
    differences = replace_table(W.differing_files(rows, delivered), os.path.join(out, "differences"))
    Q.log.info("%d workbooks can't be read, %d differ from the sheet rows; see %s", unreadable.count(), differences.count(), out)
    return rows


def load_raw_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract → CSV hand-off → the typed raw table, replaced in full; returns the table read back."""
    out = job_dir(spark, "load_raw_tickets", folder)
    return load_raw(spark, extract_table(spark, folder), os.path.join(out, "handoff"), os.path.join(out, "raw"))


def parse_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Good CSV records as typed rows.

    The records are parsed once, into one table partitioned by the reason for
    quarantine (none for good rows); counts per file are a table beside it.
    """
    out = job_dir(spark, "parse_csv_records", folder)
    records = X.read_table(spark, folder, "csv_records")
    assessed = replace_table(CSV.assess_records(CSV.with_header_order(records)), os.path.join(out, "records"), partition_by="reason")
    counts = replace_table(CSV.count_by_file(assessed, records), os.path.join(out, "file_counts"))
    total = counts.agg(F.sum("records").alias("records"), F.sum("good_records").alias("good")).first()
    Q.log.info("%s of %s CSV records are good; counts per file are in %s", total["good"], total["records"], out)
    return CSV.good_rows(assessed)


def csv_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.csv_quarantine_summary(X.read_table(spark, folder, "csv_records"))


def merge_ticket_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook export rows and good CSV drop rows in one raw layout, with their source."""
    workbook = extract_table(spark, folder).select(F.lit("workbook").alias("source"), "*")
    good, _bad = CSV.parse_csv_records(X.read_table(spark, folder, "csv_records"))
    dropped = CSV.csv_as_raw(good).select(F.lit("csv").alias("source"), "*")
    return workbook.unionByName(dropped)


# --- ticket history across snapshots ------------------------------------------------

def _rows_and_files(spark: SparkSession, folder: str):
    return X.ticket_rows(spark, folder), X.export_files(spark, folder)


def export_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    rows, files = _rows_and_files(spark, folder)
    return H.export_manifest_check(files, rows)


def ticket_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    return H.ticket_history_summary(*_rows_and_files(spark, folder))


def group_reassignment_flows(spark: SparkSession, folder: str) -> DataFrame:
    return H.group_reassignment_flows(*_rows_and_files(spark, folder))


def backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.backlog_history(*_rows_and_files(spark, folder))


def ticket_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every ticket with the time it was valid; written in full, so late files correct earlier versions."""
    path = os.path.join(job_dir(spark, "ticket_version_history", folder), "versions")
    return replace_table(H.ticket_version_history(*_rows_and_files(spark, folder)), path)


def reopen_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each group's tickets that were reopened, and the mean time to reopen."""
    rows, files = _rows_and_files(spark, folder)
    return H.reopen_rate_by_group(rows, X.read_table(spark, folder, "status_updates"), files)


def first_export_lag(spark: SparkSession, folder: str) -> DataFrame:
    return H.first_export_lag(*_rows_and_files(spark, folder))


def daily_kpi_restatements(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How far each day's figures moved between the report one week later and the latest one."""
    return H.daily_kpi_restatements(*_rows_and_files(spark, folder), as_of)


def handover_paths(spark: SparkSession, folder: str, min_tickets: int = 5) -> DataFrame:
    """Routes through support groups that many tickets share."""
    out = job_dir(spark, "handover_paths", folder)
    routes = replace_table(P.ticket_routes(*_rows_and_files(spark, folder)), os.path.join(out, "routes"))
    return P.handover_paths(routes, lambda rows, name: replace_table(rows, os.path.join(out, name)), min_tickets)


# --- what current tickets tell ------------------------------------------------------

def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return H.current_tickets(*_rows_and_files(spark, folder), list(columns))


def group_backlog_forecast(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open tickets expected per support group in the coming weeks, beside forecasts of the past four weeks.

    The table ``errors`` holds the error over the past weeks and that of guessing that nothing changes.
    """
    out = job_dir(spark, "group_backlog_forecast", folder)
    tickets = _current(spark, folder, "inc_assignment_group", "inc_state", "inc_sys_created_on", "inc_resolved_at")
    flows = replace_table(FC.weekly_flows(tickets, as_of), os.path.join(out, "flows"))
    forecast = FC.group_backlog_forecast(flows, as_of)
    errors = replace_table(FC.forecast_errors(forecast), os.path.join(out, "errors")).first()
    Q.log.info("backlog forecast: error %s, plain guess %s, over %s open tickets", errors["forecast_error"], errors["guess_error"], errors["open_tickets"])
    return forecast.drop("plain_guess")


def resolution_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of tickets still unresolved after some hours, per priority level."""
    return T.resolution_survival(_current(spark, folder, "inc_priority", "inc_state", "inc_sys_created_on", "inc_resolved_at"))


def working_time_to_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed and working hours that each ticket took."""
    return T.working_time_to_resolve(_current(spark, folder, "inc_assignment_group", "inc_priority", "inc_sys_created_on", "inc_resolved_at"))


def incident_bursts(spark: SparkSession, folder: str, gap_minutes: int = 60, min_tickets: int = 3) -> DataFrame:
    """Bursts of tickets on one configuration item."""
    return P.incident_bursts(_current(spark, folder, "inc_cmdb_ci", "inc_caller_id", "inc_sys_created_on"), gap_minutes, min_tickets)


def volume_shifts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, penalty: float = 15.0) -> DataFrame:
    """The lasting levels of each support group's weekly ticket volume."""
    return P.volume_shifts(_current(spark, folder, "inc_assignment_group", "inc_sys_created_on"), as_of, penalty)


def saved_view_percentiles(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Median and 90th-percentile resolution hours of every saved selection, from the stored table ``sketches``."""
    path = os.path.join(job_dir(spark, "saved_view_percentiles", folder), "sketches")
    sketches = replace_table(K.duration_sketches(incident_table(spark, folder, as_of)), path)
    return K.saved_view_percentiles(X.read_table(spark, folder, "saved_filters"), sketches, as_of)


# --- incremental loads ----------------------------------------------------------

def incremental_export_load(spark: SparkSession, folder: str,
                            files_per_batch: int = INC.DEFAULT_FILES_PER_BATCH) -> DataFrame:
    rows, files = _rows_and_files(spark, folder)
    return INC.incremental_export_load(spark, rows, files, job_dir(spark, "incremental_export_load", folder),
                                       files_per_batch)


def upsert_current_tickets(spark: SparkSession, folder: str,
                           files_per_batch: int = INC.DEFAULT_FILES_PER_BATCH) -> DataFrame:
    rows, files = _rows_and_files(spark, folder)
    return INC.upsert_current_tickets(spark, rows, files, job_dir(spark, "upsert_current_tickets", folder),
                                      files_per_batch)


def incremental_daily_kpis(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                           files_per_batch: int = INC.DEFAULT_FILES_PER_BATCH) -> DataFrame:
    rows, files = _rows_and_files(spark, folder)
    daily = INC.incremental_daily_kpis(spark, rows, files, job_dir(spark, "incremental_daily_kpis", folder),
                                       as_of, files_per_batch)
    return daily


# --- streaming ------------------------------------------------------------------

def _stream_args(spark: SparkSession, folder: str, table: str):
    return S.stream_source(folder, table), X.read_table(spark, folder, table).schema


def streaming_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    source, schema = _stream_args(spark, folder, "ticket_rows")
    return S.streaming_daily_volume(spark, source, schema, job_dir(spark, "streaming_daily_volume", folder))


def streaming_raw_checks(spark: SparkSession, folder: str) -> DataFrame:
    source, schema = _stream_args(spark, folder, "ticket_rows")
    return S.streaming_raw_checks(spark, source, schema, job_dir(spark, "streaming_raw_checks", folder))


def streaming_current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    source, schema = _stream_args(spark, folder, "ticket_rows")
    return S.streaming_current_tickets(spark, source, schema, X.export_files(spark, folder),
                                       job_dir(spark, "streaming_current_tickets", folder))


def sla_breach_alerts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One alert for every ticket that was open past its SLA target; each run's notices are stored beside them."""
    source, schema = _stream_args(spark, folder, "ticket_rows")
    return A.sla_breach_alerts(spark, source, schema, X.export_files(spark, folder), job_dir(spark, "sla_breach_alerts", folder), as_of)


def streaming_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    source, schema = _stream_args(spark, folder, "csv_records")
    return S.streaming_csv_ingest(spark, source, schema, job_dir(spark, "streaming_csv_ingest", folder))


# --- composite plans --------------------------------------------------------------

def daily_refresh(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                  strict: bool = False) -> DataFrame:
    """The whole refresh into a fresh run folder; returns the quality report."""
    return run_daily_refresh(spark, X.ticket_rows(spark, folder), job_dir(spark, "daily_refresh", folder), as_of,
                             strict=strict)


def dashboard_refresh(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Data of all twelve charts for the default and every saved selection, stored and read back."""
    return _stored_charts(spark, folder, "dashboard_refresh", as_of)


def saved_view_charts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each saved view's chart under its own date, priority and category selection."""
    charts = _stored_charts(spark, folder, "saved_view_charts", as_of, with_defaults=False)
    return DR.saved_view_charts(charts, X.read_table(spark, folder, "saved_filters"))


def publish_reporting_tables(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """All reporting tables from one set of exports, under fixed names; returns the size of each."""
    return publish_tables(spark, raw_table(spark, folder), job_dir(spark, "tables", folder), shared_dir(spark), as_of)


def _stored_charts(spark: SparkSession, folder: str, job: str, as_of: datetime, with_defaults: bool = True) -> DataFrame:
    """The rows of all charts.  Only counts per label are stored on the way, never the tickets."""
    incidents = incident_table(spark, folder, as_of)
    out = job_dir(spark, job, folder)
    charts = DR.dashboard_refresh(
        spark, incidents, daily_counts(incidents, as_of), build_groups(incidents, as_of, with_percentiles=False),
        X.read_table(spark, folder, "saved_filters"), as_of, work_dir=out, with_defaults=with_defaults)
    return replace_table(charts, os.path.join(out, "charts"))


#: What the watch list needs of each ticket's snapshots; the rest is never read.
WATCHED_COLUMNS = ["inc_priority", "inc_sys_created_on", "inc_resolved_at", "inc_state", "inc_assignment_group"]


def sla_breach_watchlist(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open tickets by their newest export, with SLA target, hours open and hours left."""
    rows, files = _rows_and_files(spark, folder)
    current = X.add_resolution_hours(H.current_tickets(rows, files, WATCHED_COLUMNS))
    unused = {c: F.lit(None).cast("string") for c in X.EXPORT_COLUMNS if c not in current.columns}
    return B.sla_breach_watchlist(build_staged(X.conform_raw(current.withColumns(unused)), as_of), as_of)


def sla_breach_forecast(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open tickets of each group ranked by the time left to their SLA target."""
    rows, files = _rows_and_files(spark, folder)
    return H.sla_breach_forecast(H.current_tickets(rows, files, WATCHED_COLUMNS), as_of)


PREDICTION_COLUMNS = ["inc_priority", "inc_caller_id", "inc_cmdb_ci", "inc_sys_created_on", "inc_resolved_at"]
#: The SLA model learns from tickets created before this time and is applied to the others.
LEARNED_UNTIL = datetime(2024, 6, 1)
SUGGESTION_COLUMNS = ["inc_state", "inc_resolved_at", "inc_short_description", "inc_close_code", "inc_close_notes"]


def resolution_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For every open ticket, how up to three tickets with similar subject lines were solved."""
    out = job_dir(spark, "resolution_suggestions", folder)
    current = H.current_tickets(*_rows_and_files(spark, folder), SUGGESTION_COLUMNS)
    return suggest(replace_table(current, os.path.join(out, "tickets")))


def sla_miss_prediction(spark: SparkSession, folder: str, learned_until: datetime = LEARNED_UNTIL) -> DataFrame:
    """How likely each ticket created since ``learned_until`` is to miss its SLA target.

    The tables ``model``, for later scoring, and ``errors``, its error beside
    that of guessing by priority, are replaced on every run.
    """
    out = job_dir(spark, "sla_miss_prediction", folder)
    current = H.current_tickets(*_rows_and_files(spark, folder), PREDICTION_COLUMNS).where("inc_sys_created_on is not null")
    tickets = replace_table(M.described(current), os.path.join(out, "tickets"))
    is_past = F.col("inc_sys_created_on") < ntz_literal(learned_until)
    model = replace_table(M.fit_sla_model(tickets.where(is_past)), os.path.join(out, "model"))
    scored = M.miss_probability(tickets.where(~is_past), model)
    errors = replace_table(M.prediction_errors(scored), os.path.join(out, "errors")).first()
    Q.log.info("SLA model: error %s, plain guess %s, over %d tickets", errors["model_error"], errors["guess_error"], errors["tickets"])
    return scored.select("inc_number", "miss_probability")
