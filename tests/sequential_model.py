"""A deliberately naive, sequential model of the loaders, in DuckDB.

It walks the periods one at a time exactly as a row-by-row loader would:
select the batch, count it, keep the most complete copy per id, fail the
period on a NULL id or an invalid date, insert ids not stored yet.  The tests
compare the set-based Spark plan with it.
"""

from __future__ import annotations

import datetime as dt

import duckdb

VALID_TS = "^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$"

WINNERS = f"""
SELECT * EXCLUDE (rn), gkgrecordid IS NULL
       OR (date IS NOT NULL AND (CASE WHEN regexp_matches(date, '{VALID_TS}')
                                      THEN try_strptime(date, '%Y%m%d%H%M%S') END) IS NULL) AS bad
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY gkgrecordid
        ORDER BY (v2themes IS NOT NULL AND v2themes <> '') DESC,
                 length(coalesce(v2themes, '') || coalesce(v2organizations, '') ||
                        coalesce(v2persons, '') || coalesce(v2locations, '')) DESC,
                 gkgrecordid, date, sourcecollectionidentifier, sourcecommonname,
                 documentidentifier, v2tone, v2themes, v2organizations, v2persons, v2locations,
                 amounts, quotations, allnames) AS rn
    FROM batch)
WHERE rn = 1
"""


def run_periods(tables_dir: str, periods: list[tuple[dt.date, dt.date]], stored_ids: set[str]):
    """Returns ({id: (period, documentidentifier, v2tone)}, {period: (ok, count)})."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW feed AS SELECT * FROM read_parquet('{tables_dir}/feed_records.parquet')")
    stored = set(stored_ids)
    appended, outcomes = {}, {}
    for start, end in sorted(periods):
        con.execute(f"""CREATE OR REPLACE TABLE batch AS SELECT * EXCLUDE (partition_date) FROM feed
            WHERE partition_date BETWEEN DATE '{start}' AND DATE '{end}'
              AND (coalesce(contains(v2locations, '#CI#'), false)
                   OR coalesce(contains(sourcecommonname, '.cl'), false))""")
        n = con.execute("SELECT count(*) FROM batch").fetchone()[0]
        winners = con.execute(WINNERS).fetchdf()
        if winners["bad"].any():
            outcomes[start] = (False, n)
            continue
        outcomes[start] = (True, n)
        for _, w in winners.iterrows():
            if w["gkgrecordid"] not in stored:
                stored.add(w["gkgrecordid"])
                appended[w["gkgrecordid"]] = (start, w["documentidentifier"], w["v2tone"])
    return appended, outcomes


def months(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    out, m = [], first.replace(day=1)
    while m <= last:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append((m, nxt))
        m = nxt
    return out
