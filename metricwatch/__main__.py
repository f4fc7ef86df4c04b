"""Command line: run one job and write or show its result.

    python -m metricwatch monitor_cycle --tables s3://bucket/events \\
        --as-of 2026-11-12T17:20:00+00:00 --store s3://bucket/monitor
    spark-submit --master yarn --py-files metricwatch.zip metricwatch/__main__.py alert_replay --tables ... \\
        --start-day 2026-11-02 --end-day 2026-11-29 --output s3://bucket/replay

Options a job does not take are ignored, so one wrapper serves every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from metricwatch import jobs
from metricwatch.session import build_session
from metricwatch.streaming import jobs as stream_jobs


def job_table() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    table = job_table()
    p = argparse.ArgumentParser(prog="metricwatch", description="Run one metric-monitor job.")
    p.add_argument("job", choices=sorted(table))
    p.add_argument("--tables", required=True, help="folder with feed_actions, message_actions, "
                                                   "monitor_slices and alert_routes (Parquet)")
    p.add_argument("--as-of", help="run time, ISO 8601 (UTC when no offset is given)")
    p.add_argument("--start-day")
    p.add_argument("--end-day")
    p.add_argument("--store", help="folder for the job's state tables (outbox, history, checkpoints)")
    p.add_argument("--threshold", type=float, help="day-over-day alert threshold")
    p.add_argument("--output", help="write the result here as Parquet instead of printing it")
    p.add_argument("--master", help="Spark master when not launched by spark-submit")
    a = p.parse_args(argv)

    fn = table[a.job]
    accepted = inspect.signature(fn).parameters
    given = {"as_of": a.as_of, "start_day": a.start_day, "end_day": a.end_day, "store_dir": a.store,
             "threshold": a.threshold}
    kwargs = {k: v for k, v in given.items() if v is not None and k in accepted}
    spark = build_session(a.master)
    result = fn(spark, a.tables, **kwargs)
    if a.output:
        result.write.mode("errorifexists").parquet(a.output)
    else:
        result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
