"""Command line for the scheduled jobs.

    python -m fundscope prepare --tables DIR --out DIR [--input-format csv] [--settings exploratory]
    python -m fundscope export  --tables DIR --out DIR
    python -m fundscope index   --tables DIR --index DIR
    python -m fundscope match   --tables DIR --out DIR [--n 10]
    python -m fundscope stream  --tables DIR --state DIR [--n 10]

The session comes from the environment (``spark-submit`` settings, or a
local session when run directly). Outputs are Parquet folders unless noted.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from fundscope.session import build_session

    return build_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundscope")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("prepare", help="prepare the wide project, organisation and term tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--settings", default="exploratory", choices=["package", "exploratory"])
    e = sub.add_parser("export", help="write the prepared tables as CSV with lists as JSON text")
    e.add_argument("--tables", required=True)
    e.add_argument("--out", required=True)
    i = sub.add_parser("index", help="embed project texts into the vector index (resumable)")
    i.add_argument("--tables", required=True)
    i.add_argument("--index", required=True)
    m = sub.add_parser("match", help="rank funded projects for every proposal")
    m.add_argument("--tables", required=True)
    m.add_argument("--out", required=True)
    m.add_argument("--n", type=int, default=10)
    s = sub.add_parser("stream", help="match proposals as their files arrive")
    s.add_argument("--tables", required=True)
    s.add_argument("--state", required=True)
    s.add_argument("--n", type=int, default=10)
    args = parser.parse_args(argv)
    spark = _session()
    if args.job == "prepare":
        from fundscope.plans.prepare import NOTEBOOK, PACKAGE, write_prepared

        settings = NOTEBOOK if args.settings == "exploratory" else PACKAGE
        for name, path in write_prepared(spark, args.tables, args.out, args.input_format, settings).items():
            print(f"{name}: {path}")
    elif args.job == "export":
        from fundscope.plans.interchange import export_tables

        for name, path in export_tables(spark, args.tables, args.out).items():
            print(f"{name}: {path}")
    elif args.job == "index":
        from fundscope.plans.index_build import build_project_index

        print(f"vectors: {build_project_index(spark, args.tables, args.index).count()}")
    elif args.job == "match":
        from fundscope.plans.matching import match_proposal_vectors

        match_proposal_vectors(spark, args.tables, args.n).write.mode("overwrite").parquet(args.out)
        print(f"matches: {args.out}")
    elif args.job == "stream":
        from fundscope.streaming.proposal_matches import stream_proposal_matches

        print(f"matches: {stream_proposal_matches(spark, args.tables, args.n, state_dir=args.state).count()}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
