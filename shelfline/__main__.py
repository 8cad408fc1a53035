"""Command line: run one job over a folder of input tables and write its result as Parquet.

    python -m shelfline JOB ROOT OUT [--set NAME=VALUE ...] [--master local[8]] [--checkpoint-dir DIR]

JOB is a job name such as new_products_run, history_replay_capped, bronze_to_silver,
incremental_ingest or link_funnel (``--list`` prints them all). ``--set`` gives a job's own settings, such as

    python -m shelfline new_products_run ROOT OUT --set run_id=r7 --set cap=50 --set bronze_path=DIR
    python -m shelfline folder_import FOLDER OUT --set silver_path=DIR
"""

from __future__ import annotations

import argparse
import inspect

from shelfline.plans import captures, catalog, folders, legacy, listings, runs
from shelfline.session import build_session
from shelfline.streaming import jobs as streaming


def job_table() -> dict:
    table = {}
    for module in (captures, catalog, listings, runs, legacy, folders, streaming):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                required = None if code is None else code.co_argcount - len(fn.__defaults__ or ())
                if code is not None and code.co_varnames[:2] == ("spark", "root") and required == 2:
                    table[name] = fn
    return table


def job_settings(job, given: list[str]) -> dict:
    """Settings written as NAME=VALUE, each in the type of the job's default for it."""
    known = inspect.signature(job).parameters
    settings = {}
    for name, _, value in (item.partition("=") for item in given):
        if name not in list(known)[2:]:
            raise SystemExit(f"{job.__name__} has no setting {name!r}")
        default = known[name].default
        settings[name] = value if default is None else type(default)(value)
    return settings


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and intermediate tables")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = job_table()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    job = table[args.job]
    settings = job_settings(job, args.set)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, app=f"shelfline-{args.job}", **conf)
    job(spark, args.root, **settings).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
