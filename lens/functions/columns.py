"""Column expressions shared by the jobs.

All of them are built-in Spark expressions (whole-stage code generation, no
Python workers). Time arithmetic works on ``timestamp_ntz`` values, which are
local times without a zone, so results never depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_TEXT = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_datetime(c) -> Column:
    """True when the text is a real calendar date-time ``yyyy-MM-dd HH:mm:ss``."""
    return parse_datetime(c).isNotNull()


def parse_datetime(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``; anything else → null.

    One regular expression checks the exact form; the fields then sit at fixed
    positions and ``try_make_timestamp_ntz`` checks the calendar (so 2017-02-30
    is null), independent of locale and time zone.
    """
    c = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                  part(15, 2), part(18, 2))
    return F.when(c.rlike(DATETIME_TEXT), ts).cast("timestamp_ntz")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (null if either is null)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (-1 h gives -1)."""
    return F.floor(seconds_between(start, end) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def fractional_days(start, end) -> Column:
    """Exact days from ``start`` to ``end`` as a double."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def year_month(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def has_text(c) -> Column:
    """True when the text has a non-white-space character (false for null)."""
    return F.coalesce(_col(c).rlike(r"(?U)\S"), F.lit(False))


def token_count(c) -> Column:
    """Number of white-space separated tokens (0 for empty or null text)."""
    toks = F.split(F.coalesce(_col(c), F.lit("")), r"(?U)\s+")
    return F.size(F.filter(toks, lambda t: t != F.lit(""))).cast("int")


def cut(c, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """Right-closed binning with the lowest edge excluded.

    Returns ``(bin_no, label)`` where ``bin_no`` is 1-based. A value equal to the
    lowest edge, below it, above the last edge or null falls in no bin (null).
    The last edge may be ``float('inf')``.
    """
    c = _col(c)
    assert len(labels) == len(edges) - 1
    no = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = c > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (c <= F.lit(hi))
        no = F.when(cond, F.lit(i)) if no is None else no.when(cond, F.lit(i))
    label_map = F.create_map(*[x for i, lab in enumerate(labels, start=1)
                               for x in (F.lit(i), F.lit(lab))])
    return no, label_map[no]


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere of radius ``radius_km``."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


#: Accented Latin letters and their unaccented base letters (same positions).
ACCENTED = "àáâãäåèéêëìíîïòóôõöùúûüýÿñçÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜÝÑÇ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuyyncAAAAAAEEEEIIIIOOOOOUUUUYNC"


def strip_accents(c) -> Column:
    """Map accented letters to their base letter; ß → ss, æ → ae."""
    c = F.translate(_col(c), ACCENTED, UNACCENTED)
    for src, dst in (("ß", "ss"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE")):
        c = F.replace(c, F.lit(src), F.lit(dst))
    return c
