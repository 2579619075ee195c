"""Run one job over a data folder and write its result as Parquet to a new folder.

    python -m pricecast JOB DATA_DIR OUTPUT_DIR [--master local[*]]
    python -m pricecast --list

JOB is a function name from the job modules (for example
``build_feature_table`` or ``score_requests``). On a cluster, submit the same
module with spark-submit and leave out ``--master``.
"""

from __future__ import annotations

import argparse
import sys

from pricecast.plans import evaluation, features, panel, params, serving, streaming_jobs, training, tuning

JOB_MODULES = (panel, features, evaluation, params, serving, training, tuning, streaming_jobs)


def jobs() -> dict:
    out = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                needed = code.co_varnames[: code.co_argcount - len(fn.__defaults__ or ())] if code else ()
                if needed == ("spark", "data_dir"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricecast", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table or not args.data_dir or not args.output_dir:
        parser.error("give a known JOB, DATA_DIR and OUTPUT_DIR (see --list)")
    from pricecast.session import build_session

    spark = build_session(args.master, f"pricecast-{args.job}")
    # The output folder must not exist yet: nothing the user already has is replaced.
    table[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
