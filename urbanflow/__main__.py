"""Command line: run the preparation jobs and print their reports.

    python -m urbanflow traffic-layer --tables DIR --out DIR
    python -m urbanflow noise-layer --noise FILE --buildings FILE --vars Lden LAeq --out DIR
    python -m urbanflow profile --tables DIR

The session comes from ``spark-submit`` settings when run on a cluster; the
output folders must be shared storage there.
"""

from __future__ import annotations

import argparse
import json
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="urbanflow")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("traffic-layer", help="publish the traffic, road and building layers")
    t.add_argument("--tables", required=True, help="folder holding the input tables")
    t.add_argument("--out", required=True, help="output folder")
    n = sub.add_parser("noise-layer", help="publish the noise layer from delivered files")
    n.add_argument("--noise", required=True, help="readings, .parquet or .csv")
    n.add_argument("--buildings", required=True, help="buildings, GeoParquet or GeoJSON")
    n.add_argument("--vars", nargs="+", required=True, help="measures to keep, such as Lden LAeq")
    n.add_argument("--pk-col", default="PK")
    n.add_argument("--begin-col", default="begin")
    n.add_argument("--end-col", default="end")
    n.add_argument("--out", required=True, help="output folder")
    p = sub.add_parser("profile", help="row counts, columns and time-like columns per table")
    p.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    from urbanflow.session import build_session

    spark = build_session(master=None)
    if args.command == "traffic-layer":
        from urbanflow.plans.layer import publish_traffic_layer
        report = publish_traffic_layer(spark, args.tables, args.out)
    elif args.command == "noise-layer":
        from urbanflow.plans.noise import noise_layer_from_files
        report = noise_layer_from_files(spark, args.noise, args.buildings, args.vars, args.out,
                                        args.pk_col, args.begin_col, args.end_col)
    else:
        from urbanflow.plans.layer import profile_input_tables
        report = {"tables": [r.asDict() for r in profile_input_tables(spark, args.tables).collect()]}
    print(json.dumps(report, default=str, indent=2))
    return 0


if __name__ == "__main__":
    sys.exit(main())
