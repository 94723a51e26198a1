"""Run one job from the command line.

    python -m fleethealth risk.component_risk /data/fleet --show 20
    python -m fleethealth telemetry.training_windows /data/fleet --save /shared/out/windows

``--save`` writes the result as Parquet into a new numbered version below the given folder.
"""

from __future__ import annotations

import argparse
import importlib

from fleethealth.session import build_session
from fleethealth.sources.store import next_version_path

MODULES = ("learning", "monitoring", "predictions", "reports", "risk", "streams", "tasks", "telemetry")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fleethealth", description=__doc__.split("\n")[1])
    parser.add_argument("job", help="<module>.<job>, module one of: " + ", ".join(MODULES))
    parser.add_argument("data_dir", help="folder with one Parquet file or folder per fleet table")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--save", help="write the result below this folder")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.partition(".")
    if module_name not in MODULES or not job_name:
        parser.error(f"unknown job {args.job!r}")
    job = getattr(importlib.import_module(f"fleethealth.plans.{module_name}"), job_name)
    spark = build_session(f"fleethealth-{job_name}", master=args.master)
    result = job(spark, args.data_dir)
    if args.save:
        path = next_version_path(spark, args.save)
        result.write.parquet(path)
        print(f"wrote {path}")
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        print(f"{job_name}: {result.count()} rows")


if __name__ == "__main__":
    main()
