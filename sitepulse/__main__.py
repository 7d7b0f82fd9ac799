"""Run one report or job by name: ``python -m sitepulse NAME TABLES_FOLDER``.

The result is shown (``--show N`` rows) or written as Parquet (``--out PATH``).
Session settings come from the usual Spark configuration (spark-submit
options, ``spark-defaults.conf``); the shared folder is ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from sitepulse.plans import follow_up, restarts, stats, stock, streams, visits
from sitepulse.session import build_session


def available() -> dict:
    """Every function ``(spark, tables_folder) -> DataFrame`` in the plans."""
    found = {}
    for module in (visits, stats, stock, streams, restarts, follow_up):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    runnable = available()
    parser = argparse.ArgumentParser(prog="sitepulse", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted(runnable))
    parser.add_argument("tables", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session()
    result = runnable[args.name](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
