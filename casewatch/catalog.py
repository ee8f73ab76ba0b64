"""Registry of queries and jobs by name, used by the CLI."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from casewatch.analytics import (
    durations,
    flow,
    follow_up,
    task_statistics,
    trends,
    workload,
)
from casewatch.audits import duplicates, integrity, rule_usage, spellings, verdicts
from casewatch.jobs import (
    case_tables,
    change_capture,
    export_ingest,
    ledger,
    report_runs,
    restart_drill,
    snapshot,
    task_merge,
    workbook_run,
    worklists,
)
from casewatch.models import case_type, noise, stall_risk, title_clusters
from casewatch.plans import listings, selections
from casewatch.streaming import (
    case_mirror,
    daily_activity,
    flags,
    idle_alerts,
    screening,
    work_after_closing,
)

# A query takes a SparkSession and a source; any additional parameters have defaults.
Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        workbook_run.source_to_workbooks_run,
        report_runs.daily_report_run,
        report_runs.single_report_run,
        report_runs.time_registration_report,
        report_runs.updated_time_registration_report,
        report_runs.no_activity_report,
        report_runs.report_csv_export,
        report_runs.report_workbook_export,
        restart_drill.report_run_restart,
        snapshot.source_snapshot_load,
        change_capture.snapshot_change_capture,
        export_ingest.case_export_ingest,
        export_ingest.case_date_coercion,
        task_merge.task_changes_merge,
        case_tables.case_summary,
        case_tables.case_history,
        worklists.caseworker_worklists,
        ledger.findings_ledger,
        selections.exclusion_filter,
        selections.open_cases,
        selections.cases_with_task_in_progress,
        selections.undated_or_taskless_cases,
        selections.all_tasks_match,
        selections.task_match_counts,
        listings.case_register,
        listings.case_task_listing,
        listings.report_column_widths,
        verdicts.case_verdicts,
        verdicts.near_miss_cases,
        verdicts.null_hidden_cases,
        verdicts.text_rule_differences,
        rule_usage.exclusion_rule_audit,
        rule_usage.exclusion_rule_accuracy,
        rule_usage.missed_noise_words,
        spellings.status_spellings,
        spellings.time_registration_misspellings,
        integrity.key_integrity_audit,
        integrity.state_conflicts,
        integrity.date_order_violations,
        duplicates.duplicate_case_groups,
        follow_up.idle_or_deadline_only_cases,
        follow_up.open_tasks_without_start_date,
        follow_up.overdue_tasks,
        follow_up.dormant_cases,
        follow_up.unattended_cases,
        workload.caseworker_backlog,
        workload.open_case_aging,
        workload.review_sample,
        trends.monthly_backlog,
        trends.findings_backfill,
        trends.findings_delta,
        durations.decision_lead_times,
        durations.time_to_close,
        durations.activity_gaps,
        flow.task_flow,
        task_statistics.approx_active_cases,
        task_statistics.approx_task_durations,
        task_statistics.frequent_task_titles,
        flags.stream_time_registration_flags,
        case_mirror.stream_case_upsert,
        screening.stream_case_screening,
        daily_activity.stream_daily_task_activity,
        idle_alerts.stream_idle_alerts,
        work_after_closing.stream_work_after_closing,
        noise.noise_case_classifier,
        case_type.case_type_inference,
        stall_risk.stall_risk_scores,
        title_clusters.task_title_clusters,
    )
}

STREAM_JOBS = {
    job.name: job
    for job in (
        flags.TimeRegistrationFlags,
        case_mirror.CaseMirror,
        screening.CaseScreening,
        daily_activity.DailyTaskActivity,
        idle_alerts.IdleAlerts,
        work_after_closing.WorkAfterClosing,
    )
}


def load_reference_sql(query: Query) -> str | None:
    """Load the DuckDB SQL equivalent of the query with default arguments, from a file next to its module.

    Return None for approximate queries and models, which have no SQL equivalent.
    """
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
