"""Command line: the ingest and flagging jobs as spark-submit entry points.

    spark-submit --py-files cotrade.zip cotrade/cli.py ingest-us --tables DIR --out DIR [--days N]
    python -m cotrade.cli flag-us --in TRADES_CSV_DIR --out DIR [--by publication|transaction]
    python -m cotrade.cli flag-fi --in TRADES_CSV_DIR --out DIR [--keep_history] [--no_prefer_revised]
        (with --direction both|buy|sell: buys and sells apart, on every row of the file)
    python -m cotrade.cli ingest-fi --tables DIR --out DIR [--days N] [--issuer PATTERN]
    python -m cotrade.cli job NAME --tables DIR --out DIR    (any job of cotrade.plans, as Parquet)

Outputs are folders; a job refuses to write over its own input.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cotrade.plans import fi_flagging, fi_ingest, fi_steps, reports, us_flagging, us_ingest, us_steps
from cotrade.plans import us_patterns, us_trade_steps
from cotrade.sources import tables

JOB_MODULES = [fi_steps, us_trade_steps, us_steps, fi_ingest, us_ingest, us_flagging, fi_flagging, us_patterns, reports]


def session() -> SparkSession:
    return (
        SparkSession.builder.appName("cotrade")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _flag_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--in", dest="inp", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--by", choices=["publication", "transaction"], default="publication")
    p.add_argument("--abs_tol", type=float, default=0.02)
    p.add_argument("--pct_tol", type=float, default=0.003)
    p.add_argument("--min_buyers", "--min_parties", type=int, default=2)
    p.add_argument("--direction", choices=["both", "buy", "sell"], default=None,
                   help="flag buys and sells apart, on every row of the input")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="cotrade")
    sub = ap.add_subparsers(dest="cmd", required=True)
    p = sub.add_parser("flag-us", help="flag coordinated buys in a US trade CSV folder")
    _flag_args(p)
    p = sub.add_parser("flag-fi", help="dedupe and flag an FI trade CSV folder")
    _flag_args(p)
    p.add_argument("--keep_history", action="store_true")
    p.add_argument("--no_prefer_revised", action="store_true")
    p = sub.add_parser("ingest-us", help="landed responses to the 12-column US trade CSV")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--days", type=int, default=1)
    p.add_argument("--as-of", dest="as_of", type=dt.date.fromisoformat, default=None)
    p.add_argument("--include_codes", default="P,C")
    p.add_argument("--no_tenpct_filter", action="store_true")
    p.add_argument("--keep_otc", action="store_true")
    p = sub.add_parser("ingest-fi", help="landed register pages to the FI trade CSV")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--days", type=int, default=1)
    p.add_argument("--issuer", default=None)
    p = sub.add_parser("job", help="run any job over the landed tables and write Parquet")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    a = ap.parse_args(argv)

    spark = session()
    apart = dict(by=a.by, abs_tol=a.abs_tol, pct_tol=a.pct_tol, min_parties=a.min_buyers,
                 direction=a.direction) if a.cmd in ("flag-us", "flag-fi") else {}
    if a.cmd == "flag-us" and a.direction:
        us_flagging.write_us_directions(spark, a.inp, a.out, **apart)
    elif a.cmd == "flag-fi" and a.direction:
        fi_flagging.write_fi_directions(spark, a.inp, a.out, keep_history=a.keep_history,
                                        prefer_revised=not a.no_prefer_revised, **apart)
    elif a.cmd == "flag-us":
        us_flagging.write_flag_us(spark, a.inp, a.out, by=a.by, abs_tol=a.abs_tol, pct_tol=a.pct_tol,
                                  min_buyers=a.min_buyers)
    elif a.cmd == "flag-fi":
        fi_flagging.write_flag_fi(spark, a.inp, a.out, by=a.by, abs_tol=a.abs_tol, pct_tol=a.pct_tol,
                                  min_buyers=a.min_buyers, keep_history=a.keep_history,
                                  prefer_revised=not a.no_prefer_revised)
    elif a.cmd == "ingest-us":
        df = us_ingest.ingest_us_filings(spark, a.tables, days=a.days, as_of=a.as_of, codes=a.include_codes,
                                         ten_pct_only=not a.no_tenpct_filter, keep_otc=a.keep_otc)
        tables.write_trades_csv(df, a.out)
    elif a.cmd == "ingest-fi":
        fi_ingest.ingest_fi_register(spark, a.tables, a.days, a.issuer, output_path=a.out)
    else:
        fn = next((getattr(m, a.name) for m in JOB_MODULES if hasattr(m, a.name)), None)
        if fn is None:
            raise SystemExit(f"unknown job {a.name}")
        fn(spark, a.tables).write.mode("overwrite").parquet(a.out)
    tables.remove_work(spark)


if __name__ == "__main__":
    main()
