"""Run one job from the command line and write its result as Parquet.

    python -m fieldbook JOB ROOT OUT [--cores N]

JOB is a job name from :mod:`fieldbook.plans` or :mod:`fieldbook.streaming`
(for example ``build_master_dictionary``), ROOT the folder of input tables,
OUT the folder to write. The receipt of the write is printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import fieldbook.plans
import fieldbook.streaming
from fieldbook.session import local_session
from fieldbook.sinks.tables import write_table


def jobs() -> dict:
    found = {}
    for package in (fieldbook.plans, fieldbook.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name in dir(module):
                fn = getattr(module, name)
                if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                    if not inspect.isfunction(fn):
                        continue
                    params = list(inspect.signature(fn).parameters.values())
                    takes_root = [p.name for p in params[:2]] == ["spark", "root"]
                    if takes_root and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                        found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m fieldbook", description="Run one fieldbook job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("root", help="folder holding the input tables as {name}.parquet")
    parser.add_argument("out", help="folder to write the result to")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args()
    spark = local_session(cores=args.cores, shuffle_partitions=args.cores)
    result = jobs()[args.job](spark, args.root)
    print(write_table(result, f"{args.out.rstrip('/')}/{args.job}.parquet", name=args.job))
    spark.stop()


if __name__ == "__main__":
    main()
