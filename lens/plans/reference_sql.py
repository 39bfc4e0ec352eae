"""Reference SQL of the jobs that SQL can state, for cross-checking on another engine.

Each ``sql/<job>.sql`` file computes what the job of that name returns, over
the raw tables registered under their own names (DuckDB dialect). Shared
pieces live in ``sql/parts`` and are written as ``{orders}``, ``{items}``,
``{order_lines}``, ``{zip_centroids}`` and so on; three macros spell the date rules:
``{ts:col}`` parses date text (null when not a real ``yyyy-MM-dd HH:mm:ss``),
``{days:a,b}`` is whole 24-hour periods from a to b rounded down, and
``{bad:col}`` is 1 for a non-null text that does not parse.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PARTS = ("orders", "items", "order_lines", "zip_centroids", "item_summary", "payment_summary",
         "review_base", "box")
DATE_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def _parse(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{DATE_PATTERN}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def expand(text: str) -> str:
    """Substitute the shared parts and date macros into one SQL text."""
    for _ in range(4):
        for part in PARTS:
            token = "{" + part + "}"
            if token in text:
                text = text.replace(token, (SQL_DIR / "parts" / f"{part}.sql").read_text().strip())
    text = re.sub(r"\{bad:([^}]+)\}",
                  lambda m: f"(CASE WHEN {m[1]} IS NOT NULL AND {_parse(m[1])} IS NULL "
                            f"THEN 1 ELSE 0 END)", text)
    text = re.sub(r"\{ts:([^}]+)\}", lambda m: _parse(m[1]), text)
    text = re.sub(r"\{days:([^,}]+),([^}]+)\}",
                  lambda m: f"CAST(floor(date_diff('second', {m[1]}, {m[2]}) / 86400.0) AS BIGINT)",
                  text)
    return text


def reference_queries() -> dict[str, str]:
    """Job name → reference SQL text."""
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
