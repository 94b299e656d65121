"""Job settings: reporting date and the names of the tables a job writes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The reporting date of a run.

    ``None`` means today's date in UTC, the way the reports were run daily;
    pass an explicit date to make a run repeatable.
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


@dataclass(frozen=True)
class TableSettings:
    """Where snapshot tables go: ``<schema>.<prefix><name><suffix>``.

    ``root`` is the folder holding the table data; ``None`` means the
    session's shared checkpoint folder (``spark.checkpoint.dir``).
    """

    schema: str = "memberlens"
    prefix: str = ""
    suffix: str = ""
    root: str | None = None

    def table_name(self, name: str) -> str:
        return f"{self.schema}.{self.prefix}{name}{self.suffix}"

    def folder_name(self, name: str) -> str:
        return f"{self.prefix}{name}{self.suffix}"
