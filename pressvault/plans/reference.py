"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the result of the job of the same name in
``jobs`` with its example parameters, over tables registered as views under
their own names.  The test suite runs both and compares them; the SQL is a
specification of results, not a second implementation to deploy.

Pieces shared by several files (the archive-row projection, the completeness
order, the relevance test) live once in ``sql/fragments`` and are written as
``{name}`` in a file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


FRAGMENT_DIR = SQL_DIR / "fragments"


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    fragments = {"{" + f.stem + "}": f.read_text(encoding="utf-8").strip()
                 for f in FRAGMENT_DIR.glob("*.sql")}
    # Fragments may use other fragments; a few passes resolve any nesting.
    for _ in range(len(fragments) + 1):
        before = text
        for token, body in fragments.items():
            text = text.replace(token, body)
        if text == before:
            break
    return text


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
