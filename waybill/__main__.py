"""Command line: run the day's reports, one report, or a streaming job.

    python -m waybill daily  --root DATA --out OUT [--as-of "2024-03-01 12:00:00"] [--run-id RUN]
    python -m waybill report NAME --root DATA --out OUT
    python -m waybill sheet KIND SHEET.csv --out OUT [--as-of "2024-03-01 12:00:00"] [--run-id RUN]
    python -m waybill sheets LIST=SHEET.csv ... --out OUT [--as-of "2024-03-01 12:00:00"] [--run-id RUN]
    python -m waybill repair [LIST=SHEET.csv ...] --root DATA --out OUT [--as-of "2024-03-01 12:00:00"] [--run-id RUN]
    python -m waybill stream NAME --root DATA --out OUT --checkpoint CKPT [--drain]

``report`` writes any batch job of ``waybill.plans`` (by its name, e.g.
``billing_report``) as a headed CSV.  ``sheet`` turns the lines of a headerless
CSV sheet into commands (``status_update``, ``dispatch`` or ``mark_delivered``)
and writes them to ``OUT/outbox``, unusable lines to ``OUT/ledger``.  ``sheets`` does so for
several sheets at once and records the outcome of every line.  ``repair`` runs all repair jobs,
with the given sheets or, without any, those loaded into ``upload_rows``.  ``stream`` runs a streaming job over
the tables under ``--root`` until the input available now is processed; run
it again with the same checkpoint to continue, and pass ``--drain`` on the
last run once the input is complete.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import importlib
import json

from waybill.config import DEFAULT_RUN
from waybill.plans import commands
from waybill.plans.repair_run import run_repairs
from waybill.plans.sheet_run import read_sheets, run_sheet_commands
from waybill.session import build_session
from waybill.sources.sheets import read_sheet_csv
from waybill.sources.sinks import write_report
from waybill.sources.tables import Tables

PLAN_MODULES = [
    "backlog", "billing", "commands", "documents", "failures", "forecast", "history", "push", "requests", "risk", "rollback", "sheets", "shipping",
]
SHEETS = {
    "status_update": commands.run_status_updates,
    "dispatch": commands.run_dispatch_events,
    "mark_delivered": commands.run_mark_delivered,
}
STREAMS = {
    "stream_tracking_events": ("tracking_events",),
    "stream_latest_status": ("tracking_events",),
    "stream_milestone_times": ("tracking_events",),
    "hourly_hub_scans": ("tracking_events",),
    "stream_failure_recovery": ("creation_failures", "created_ids"),
    "stream_push_audit": ("outbound_messages",),
    "stream_scan_sessions": ("tracking_events",),
}
# Streams whose output is a table that only grows; the others' results are written anew by each run.
APPENDED = ("stream_tracking_events", "stream_push_audit")


def _find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"waybill.plans.{module_name}")
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"no report named {name}")


def _named_sheet(text: str) -> tuple[str, str]:
    """``LIST=PATH`` as a pair."""
    name, found, path = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text} is not of the form LIST=SHEET.csv")
    return name, path


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--as-of", type=_dt.datetime.fromisoformat, default=DEFAULT_RUN.as_of)
    parser.add_argument("--run-id", default=DEFAULT_RUN.run_id)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="waybill")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily")
    daily.add_argument("--root", required=True)
    daily.add_argument("--out", required=True)
    _add_run_options(daily)
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("--root", required=True)
    report.add_argument("--out", required=True)
    sheet = sub.add_parser("sheet")
    sheet.add_argument("kind", choices=sorted(SHEETS))
    sheet.add_argument("sheet")
    sheet.add_argument("--out", required=True)
    _add_run_options(sheet)
    sheets = sub.add_parser("sheets")
    sheets.add_argument("sheets", nargs="+", type=_named_sheet, metavar="LIST=SHEET.csv")
    sheets.add_argument("--out", required=True)
    _add_run_options(sheets)
    repair = sub.add_parser("repair")
    repair.add_argument("sheets", nargs="*", type=_named_sheet, metavar="LIST=SHEET.csv")
    repair.add_argument("--root", required=True)
    repair.add_argument("--out", required=True)
    _add_run_options(repair)
    stream = sub.add_parser("stream")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--root", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--drain", action="store_true", help="the input is complete: emit every pending window, session or failure")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily":
        from waybill.plans.daily_run import daily_report_run

        manifest = daily_report_run(spark, args.root, args.out, args.as_of, args.run_id)
        print(json.dumps([row.asDict() for row in manifest.collect()]))
    elif args.command == "report":
        summary = write_report(_find_job(args.name)(spark, args.root), args.out)
        print(json.dumps({"report": args.name, "rows": summary.rows, "path": summary.path}))
    elif args.command == "sheet":
        SHEETS[args.kind](read_sheet_csv(spark, args.sheet, args.kind), args.out, args.run_id, as_of=args.as_of)
        print(json.dumps({"sheet": args.kind, "out": args.out}))
    elif args.command == "sheets":
        outcomes = run_sheet_commands(read_sheets(spark, dict(args.sheets)), args.out, args.as_of, args.run_id)
        print(json.dumps({row["outcome"]: row["count"] for row in outcomes.groupBy("outcome").count().collect()}))
    elif args.command == "repair":
        t = Tables(spark, args.root)
        upload_rows = read_sheets(spark, dict(args.sheets)) if args.sheets else t.upload_rows
        manifest = run_repairs(t.shipments, t.status_history, t.request_docs, upload_rows, args.out, args.as_of, args.run_id)
        print(json.dumps([row.asDict() for row in manifest.collect()]))
    else:
        from waybill.streaming import jobs
        from waybill.streaming.runner import file_pattern

        import inspect

        sources = [file_pattern(args.root, table) for table in STREAMS[args.name]]
        job = getattr(jobs, args.name)
        extra = {"drain": args.drain} if "drain" in inspect.signature(job).parameters else {}
        result = job(spark, *sources, args.out, args.checkpoint, **extra)
        if args.name not in APPENDED:
            result.write.mode("overwrite").parquet(f"{args.out}/result")
        print(json.dumps({"stream": args.name, "out": args.out}))


if __name__ == "__main__":
    main()
