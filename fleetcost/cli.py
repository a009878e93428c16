"""Command line: run one job over a data folder and publish its result.

    python -m fleetcost <job> <data_dir> [--master local[8]] [--show 20]

The result is published as the newest version of table ``<job>`` under the
working folder (``spark.checkpoint.dir``), and its path is printed.
"""

from __future__ import annotations

import argparse

from fleetcost.plans import forecasts, history, models, registry, streams, work_orders
from fleetcost.session import build_session
from fleetcost.sources.snapshots import latest_version_path, publish

JOB_MODULES = (work_orders, history, registry, forecasts, models, streams)


def available_jobs() -> dict:
    """Every public job function ``(spark, data_dir) -> DataFrame`` of the plan modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="fleetcost", description="Run a fleet maintenance cost job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the session's configured master")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = jobs[args.job](spark, args.data_dir)
    published = publish(result, args.job)
    if args.show:
        published.show(args.show, truncate=False)
    print(latest_version_path(spark, args.job))


if __name__ == "__main__":
    main()
