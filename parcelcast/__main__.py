"""Run one job over a data folder and print or save its result.

    python -m parcelcast JOB DATA_DIR [--out PATH] [--master local[8]] [--show N]
"""

from __future__ import annotations

import argparse
import sys

from parcelcast.catalog import JOBS
from parcelcast.session import build_session


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="parcelcast", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    ap.add_argument("--out", help="write the result as Parquet here instead of showing it")
    ap.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    ap.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
