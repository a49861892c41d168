"""Scheduled loads: ``python -m pressvault backfill`` and ``python -m pressvault catch-up``.

Both can run again at any time: loaded periods are skipped and stored articles
are never added twice.  The exit code is 1 if a period failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pressvault.plans.load import BACKFILL_START, backfill_monthly, catch_up_daily
from pressvault.session import build_session
from pressvault.sources.feed import scan_records


def main(arguments: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pressvault", description=__doc__)
    parser.add_argument("job", choices=["backfill", "catch-up"],
                        help="load all pending months, or the days since the newest article")
    parser.add_argument("--feed", required=True, help="path of the feed")
    parser.add_argument("--archive", required=True, help="path of the article archive")
    parser.add_argument("--ledger", required=True, help="path of this job's ledger")
    parser.add_argument("--format", default="parquet", help="Spark format of the feed")
    parser.add_argument("--partition-column", default="partition_date",
                        help="the feed's column of delivery dates")
    parser.add_argument("--start", type=dt.date.fromisoformat, default=BACKFILL_START,
                        help="first day of the backfill")
    parser.add_argument("--today", type=dt.date.fromisoformat, default=dt.date.today())
    parser.add_argument("--retry-gaps", action="store_true",
                        help="let the catch-up load earlier failed days again")
    parser.add_argument("--checkpoint-dir", help="shared folder, if the session names none")
    args = parser.parse_args(arguments)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(extra_conf=conf)
    feed = scan_records(spark, args.feed, args.format, partition_column=args.partition_column)
    # Periods that are still receiving rows stay open, so the next run completes them.
    if args.job == "backfill":
        result = backfill_monthly(feed, args.archive, args.ledger, args.today, args.start, closed_only=True)
    else:
        result = catch_up_daily(feed, args.archive, args.ledger, args.today,
                                retry_gaps=args.retry_gaps, closed_only=True)
    print(f"{result.appended.count()} articles added, {len(result.failed)} periods failed")
    for period in result.failed:
        print(f"{period}: {result.errors.get(period, 'a null id or an invalid date')}", file=sys.stderr)
    return int(bool(result.failed))


if __name__ == "__main__":
    sys.exit(main())
