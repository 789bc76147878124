"""Registry and command line of the shipped jobs.

    python -m carepath.jobs list
    python -m carepath.jobs run JOB EXTRACT_FOLDER [--show N] [--out FOLDER]

``EXTRACT_FOLDER`` holds the ``<table>.parquet`` extracts.  Jobs that write
(full refresh, incremental run, backfill, merges, streaming) put their table
versions under ``carepath.output.dir`` (default: inside the session's
checkpoint folder).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carepath.plans import affected, community_health, group_sessions, reports, rule_jobs, runs, scheduled, upgrade
from carepath.sources import scan
from carepath.streaming import refresh as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # sources and lookups
    "tracker_scan": scan.tracker_scan,
    "resolve_element_codes": reports.resolve_element_codes,
    "last_run_mark": reports.last_run_mark,
    "changed_enrollments": reports.changed_enrollments,
    "event_enrollment": reports.event_enrollment,
    # events and cells
    "stage_events": reports.stage_events,
    "stage_values": reports.stage_values,
    "event_values": reports.event_values,
    "values_matching": reports.values_matching,
    "join_event_values": reports.join_event_values,
    "semi_join_metadata": reports.semi_join_metadata,
    "first_event": reports.first_event,
    "last_event": reports.last_event,
    "first_event_value": reports.first_event_value,
    "last_event_value": reports.last_event_value,
    "stage_max_stamp": reports.stage_max_stamp,
    "stage_event_date": reports.stage_event_date,
    "align_stages": reports.align_stages,
    "days_between_stages": reports.days_between_stages,
    # aggregates and typed reads
    "event_count": reports.event_count,
    "closed_case_consultations": reports.closed_case_consultations,
    "value_sum": reports.value_sum,
    "value_count": reports.value_count,
    "value_max": reports.value_max,
    "item_sum": reports.item_sum,
    "typed_values": reports.typed_values,
    "value_arithmetic": reports.value_arithmetic,
    "calendar_days": reports.calendar_days_report,
    "stamp_arithmetic": reports.stamp_arithmetic,
    "classify": reports.classify_report,
    "malformed_numeric_values": reports.malformed_numeric_values,
    # rules (change sets, not written)
    "copy_first_value": rule_jobs.copy_first_value,
    "copy_last_value": rule_jobs.copy_last_value,
    "length_of_intervention": rule_jobs.length_of_intervention,
    "subtract_values": rule_jobs.subtract_values,
    "save_event_count": rule_jobs.save_event_count,
    "followup_count": rule_jobs.followup_count,
    "divide_values": rule_jobs.divide_values,
    "consultations_by_type": rule_jobs.consultations_by_type,
    "session_mode": rule_jobs.session_mode,
    "psychotropics_flag": rule_jobs.psychotropics_flag,
    "referred_flag": rule_jobs.referred_flag,
    "number_events": rule_jobs.number_events,
    "referred_internal_flag": rule_jobs.referred_internal_flag,
    "total_beneficiaries": rule_jobs.total_beneficiaries,
    "condition_at_exit": rule_jobs.condition_at_exit,
    "subtract_single_stages": rule_jobs.subtract_single_stages,
    "child_score_correction": rule_jobs.child_score_correction,
    "mental_health_program": rule_jobs.mental_health_program,
    # archived variants
    "legacy_stage_events": reports.legacy_stage_events,
    "legacy_stage_values": reports.legacy_stage_values,
    "legacy_event_count": reports.legacy_event_count,
    "legacy_copy_value": rule_jobs.legacy_copy_value,
    "legacy_copy_count": rule_jobs.legacy_copy_count,
    "legacy_days_between": rule_jobs.legacy_days_between,
    "legacy_program": runs.legacy_program,
    # a site's own program
    "custom_program": community_health.custom_program,
    "rules_from_sql": group_sessions.group_session_figures,
    # writing runs
    "upsert_values": runs.upsert_values,
    "legacy_upsert": runs.legacy_upsert,
    "delete_values": runs.delete_values,
    "touch_events": runs.touch_events,
    "change_audit": runs.change_audit,
    "full_refresh": runs.full_refresh,
    "incremental_run": runs.incremental_run,
    "backfill_once": runs.backfill_once,
    "backfill_then_refresh": runs.backfill_then_refresh,
    "missed_edits_refresh": runs.missed_edits_refresh,
    "outcome_report": reports.outcome_report,
    "closure_summary": runs.closure_summary,
    "affected_results": affected.affected_results,
    "rules_upgrade": upgrade.rules_upgrade,
    # deliveries of event changes
    "scheduled_runs": scheduled.scheduled_runs,
    "restated_figures": scheduled.restated_figures,
    "stream_replay": streaming.stream_replay,
    # streaming
    "change_feed_enrollments": streaming.change_feed_enrollments,
    "streaming_refresh": streaming.streaming_refresh,
}


def main(argv: list[str] | None = None) -> int:
    from carepath.session import STORE_CONF, build_session

    parser = argparse.ArgumentParser(prog="carepath.jobs")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("extract")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as parquet to this folder")
    run.add_argument("--master", default=None)
    run.add_argument("--store", help="folder that keeps derived cells, the run log and stream "
                                     "progress, so that the next run continues from them")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(args.master, extra_conf={STORE_CONF: args.store} if args.store else None)
    df = JOBS[args.job](spark, args.extract)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
