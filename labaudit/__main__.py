"""Run one job from the command line and store or show its result.

    spark-submit --py-files labaudit.zip -m labaudit JOB TABLES_FOLDER [--out PATH] [--show N]
        [--run-dir PATH] [--run-ts TIME] [--ledger PATH]

``JOB`` is a function name of ``labaudit.jobs`` (``python -m labaudit --list``
prints them). With ``--out`` the result is written as Parquet; otherwise the
first rows are printed. A job that runs every day takes the folder or ledger
that it continues, and the time that it stamps on its rows (UTC unless the time
names a zone).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from labaudit import jobs
from labaudit.session import build_session


def job_names() -> list[str]:
    """Public functions of ``labaudit.jobs`` that take ``(spark, root)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def _time(value: str) -> dt.datetime:
    time = dt.datetime.fromisoformat(value)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="labaudit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--run-dir", help="folder of stored tables that the job continues")
    parser.add_argument("--run-ts", type=_time, help="time of the run, such as 2026-01-10T00:00:00")
    parser.add_argument("--ledger", dest="ledger_path", help="inference ledger that the job continues")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("give a job name from --list and the tables folder")
    job = getattr(jobs, args.job)
    given = {k: v for k in ("run_dir", "run_ts", "ledger_path") if (v := getattr(args, k)) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = build_session(app_name=f"labaudit-{args.job}")
    result = job(spark, args.tables, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
