"""Run one named job over a store folder and write its result as Parquet.

    python -m ludex <job> <store root> <output folder> [--set NAME=VALUE ...] [--published]
                    [--checkpoint-dir DIR] [--master URL]

Jobs are the functions of (spark, root) in ludex.plans and ludex.streaming; `--list` prints
their names and parameters. `--published` shows pages and reports with everything that earlier
jobs have published.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from ludex.plans import accounts, checkout, forms, insights, maintenance, pricing, quality, recommendations, refresh, reporting, storefront
from ludex.session import PUBLISHED_CONF, build_session
from ludex.streaming import carts as stream_carts
from ludex.streaming import charts as stream_charts
from ludex.streaming import forms as stream_forms

MODULES = [storefront, reporting, checkout, quality, forms, accounts, maintenance, insights, recommendations, pricing, refresh, stream_carts, stream_charts, stream_forms]


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def settings(job: object, given: list[str]) -> dict[str, object]:
    """The job's parameters from NAME=VALUE texts; a value for text stays as typed, others are
    written as in Python: 5, (2010, 2015), ("action", "fps") or None."""
    known = {name: str(p.annotation) for name, p in list(inspect.signature(job).parameters.items())[2:]}
    found = {}
    for name, _, value in (text.partition("=") for text in given):
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name}; it has {', '.join(known) or 'none'}")
        found[name] = value if known[name].startswith("str") and value != "None" else ast.literal_eval(value)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ludex", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--master")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="given")
    parser.add_argument("--published", action="store_true")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, job in sorted(available.items()):
            print(name, *list(inspect.signature(job).parameters)[2:])
        return 0
    if args.job not in available or not args.root or not args.output:
        parser.error("give a known job, a store root and an output folder")
    try:
        parameters = settings(available[args.job], args.given)
    except (ValueError, SyntaxError) as problem:
        parser.error(str(problem))
    spark = build_session(args.master, **{PUBLISHED_CONF: str(args.published).lower()})
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    available[args.job](spark, args.root, **parameters).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
