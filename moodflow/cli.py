"""Run a moodflow job from the command line.

    python -m moodflow list
    python -m moodflow run sentiment_report --root /data/tweets --out /data/reports/today --format parquet
    python -m moodflow run sentiment_report --root /data/tweets --set mode=lookup --show 20
    spark-submit --master yarn moodflow/__main__.py run live_sentiment_job --root /data/tweets --set buffering=true

Job options are passed with ``--set name=value`` (integers and true/false are converted).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from moodflow.plans import jobs as batch_jobs
from moodflow.streaming import jobs as stream_jobs

_HELPERS = {"archive_tweets", "archive_tweets_with_lines", "lexicon", "feed_tweets", "topic_tweets", "archive_emotion",
            "publish", "topic_stream", "status_stream", "topic_scan_batch"}


def available() -> dict:
    """Job name -> function taking (spark, root, ...)."""
    out = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def _value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    try:
        return int(text)
    except ValueError:
        try:
            return float(text)
        except ValueError:
            return text


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="moodflow", description="Sentiment analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the tables")
    run.add_argument("--out", help="write the result here (default: show it)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job option")
    run.add_argument("--master", help="Spark master (default: left to the launcher)")
    args = parser.parse_args(argv)

    jobs = available()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'moodflow list'")
    options = {}
    for item in args.set:
        name, _, value = item.partition("=")
        options[name] = _value(value)

    from moodflow.session import build_session

    spark = build_session(master=args.master, app_name=f"moodflow-{args.job}")
    result = jobs[args.job](spark, args.root, **options)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
