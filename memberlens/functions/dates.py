"""Date constants and validity predicates.

Three different "valid now" rules appear in the reports and are kept apart:
closed ranges (both bounds inclusive), half-open ranges (end day excluded),
and ranges whose NULL end means open. Open ends are also written as far-future
sentinels; each sentinel is its own constant because the reports compare with
them by equality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-end sentinels and far dates used by the reports, as stored or compared.
OPEN_END = dt.date(9999, 12, 31)  # technical validity end of a current version
FAR_2999 = dt.date(2999, 12, 31)  # NULL removal date read as "no end"
FAR_2099 = dt.date(2099, 12, 31)  # NULL removal date in the source system
SUBSCRIPTION_EPOCH = dt.date(2024, 1, 1)  # start of the "since 2024" cohorts

_UTC = dt.timezone.utc
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date) -> Column:
    return F.lit(d)


def utc_date(ts: str | Column) -> Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_midnight(d: dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on day ``d``."""
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=_UTC))


def after_start_of(day: str | Column, ts: str | Column) -> Column:
    """``ts`` is later than 00:00 UTC of the date ``day``."""
    return F.unix_micros(_col(ts)) > F.unix_date(_col(day)).cast("long") * _MICROS_PER_DAY


def created_between(ts: str | Column, first: dt.date, last: dt.date | None = None) -> Column:
    """``first <= utc_date(ts) <= last`` written as a timestamp range.

    The range form compares the raw column with literals, so Parquet row-group
    statistics can skip data; ``last=None`` means no upper bound.
    """
    c = _col(ts)
    cond = c >= utc_midnight(first)
    if last is not None:
        cond = cond & (c < utc_midnight(last + dt.timedelta(days=1)))
    return cond


def valid_closed(as_of: dt.date, start: str | Column = "datdebvld", end: str | Column = "datfinvld") -> Column:
    """``start <= as_of <= end``; a NULL bound makes the row invalid."""
    d = lit_date(as_of)
    return (_col(start) <= d) & (d <= _col(end))


def valid_half_open(as_of: dt.date, start: str | Column = "datdebvld", end: str | Column = "datfinvld") -> Column:
    """``start <= as_of < end``: a version ending on ``as_of`` is no longer valid."""
    d = lit_date(as_of)
    return (_col(start) <= d) & (d < _col(end))


def valid_open_end(as_of: dt.date, start: str | Column, end: str | Column) -> Column:
    """``start <= as_of`` and (``end`` NULL or ``as_of <= end``)."""
    d = lit_date(as_of)
    e = _col(end)
    return (_col(start) <= d) & (e.isNull() | (d <= e))


def not_ended(as_of: dt.date, end: str | Column) -> Column:
    """``as_of <= end``, a NULL end meaning open."""
    e = _col(end)
    return e.isNull() | (lit_date(as_of) <= e)


def is_current_version(end: str | Column = "datfinvld") -> Column:
    """Current technical version, by equality with the open-end sentinel."""
    return _col(end) == lit_date(OPEN_END)
