"""Run one job from the command line.

    python -m trackbase JOB INPUT_ROOT [OUTPUT_PATH] [--dataset NAME] [--lake FOLDER] [--target FOLDER]
        [--master URL] [--conf KEY=VALUE ...]

JOB is the name of a job function in ``trackbase.plans`` (for example
``normalize_dataset_with_quarantine`` or ``playlist_stats``); INPUT_ROOT holds
the input tables as ``<name>.parquet``.  With OUTPUT_PATH the result is
written there as Parquet, otherwise the first rows are shown.  ``--dataset``
chooses the delivery that a job handles; ``--lake`` and ``--target`` name the
lasting folders it writes to.
"""

from __future__ import annotations

import argparse
import inspect

from trackbase.plans import etl_jobs, intake_jobs, report_jobs
from trackbase.session import build_session

#: Options and the job parameters that they set.
PARAMETERS = {"dataset": "dataset", "lake": "lake_root", "target": "target_root"}


def find_job(name: str):
    """The job function of that name in the plans modules."""
    for module in (etl_jobs, report_jobs, intake_jobs):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m trackbase", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("input_root")
    parser.add_argument("output_path", nargs="?")
    for option in PARAMETERS:
        parser.add_argument(f"--{option}")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    given = {parameter: getattr(args, option) for option, parameter in PARAMETERS.items() if getattr(args, option)}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} doesn't take {', '.join(sorted(unknown))}")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"trackbase-{args.job}", conf)
    result = job(spark, args.input_root, **given)
    if args.output_path:
        result.write.mode("errorifexists").parquet(args.output_path)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
