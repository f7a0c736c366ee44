"""Command line: run one job over a folder of landing-zone tables, or process
a folder of raw trip files.

    python -m tripwright list
    python -m tripwright run JOB DATA_DIR [--show N] [--out PATH] [--master URL]
    python -m tripwright process RAW_DIR OUTPUT_DIR [--max-batches N] [--master URL]

``run`` prints the first N result rows, or writes the whole result as
Parquet to PATH with --out. ``process`` takes the next pending CSV batches
under RAW_DIR, writes their tables to OUTPUT_DIR and reports them.
"""

from __future__ import annotations

import argparse
import sys

from tripwright.catalog import JOBS
from tripwright.plans.incremental import DEFAULT_MAX_BATCHES, process_landing_folder, summarize
from tripwright.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripwright")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    run.add_argument("--master")
    process = sub.add_parser("process", help="process the next raw trip files of a folder")
    process.add_argument("raw_dir")
    process.add_argument("output_dir")
    process.add_argument("--max-batches", type=int, default=DEFAULT_MAX_BATCHES)
    process.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, (job, _) in sorted(JOBS.items()):
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    spark = build_session(args.master)
    if args.command == "process":
        print(summarize(process_landing_folder(spark, args.raw_dir, args.output_dir, args.max_batches)))
        spark.stop()
        return 0
    result = JOBS[args.job][0](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
