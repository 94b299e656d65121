"""Text clean-up expressions shared by the reports (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits_only(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits (NULL stays NULL)."""
    return _col(c).rlike(r"^[0-9]+\z")


def as_number(c: str | Column) -> Column:
    """Digit-only text as DECIMAL(38,0), leading zeros aside; other text (or a larger number) as NULL."""
    x = _col(c)
    return F.when(x.rlike(r"^0*[0-9]{1,38}\z"), F.regexp_replace(x, "^0+(?=[0-9])", "").cast("decimal(38,0)"))


def upper_trim(c: str | Column) -> Column:
    """Upper-cased with surrounding white space removed; NULL stays NULL."""
    return F.upper(F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r")))


def normalise_town(c: str | Column) -> Column:
    """Town for comparison: upper case, 'CEDEX' and digits removed, hyphens to spaces, trimmed."""
    up = F.upper(_col(c))
    no_cedex = F.replace(up, F.lit("CEDEX"), F.lit(""))
    no_digits = F.translate(no_cedex, "0123456789", "")
    return F.trim(F.translate(no_digits, "-", " "))


def capitalise_words(c: str | Column) -> Column:
    """Capitalise each word, a word starting after any non-alphanumeric character.

    ``jean-luc o'neil`` becomes ``Jean-Luc O'Neil``. The text is cut into runs
    of letters/digits and runs of other characters; each run gets an upper-case
    first character and lower-case rest.
    """
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    return F.array_join(
        F.transform(runs, lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.substring(w, 2, 1 << 30))),
        "",
    )


def tail_field(c: str | Column, from_end: int, length: int) -> Column:
    """``length`` characters starting ``from_end`` characters before the end.

    Positions before the first character count as absent, so a text shorter
    than ``from_end`` yields only its first ``len - from_end + length``
    characters (empty when that is not positive).
    """
    x = _col(c)
    start = F.length(x) - (from_end - 1)
    return F.when(start >= 1, F.substr(x, start, F.lit(length))).otherwise(
        F.substr(x, F.lit(1), F.greatest(start - 1 + length, F.lit(0)))
    )


def mail_shape_ok(c: str | Column) -> Column:
    """Trimmed value has exactly one '@', text on both sides and no inner space."""
    return F.coalesce(F.trim(_col(c)).rlike("^[^@ ]+@[^@ ]+$"), F.lit(False))


def mail_local_part(c: str | Column, n: int) -> Column:
    """The ``n``-th dot-separated field (1-based) of the part before '@'; NULL when absent."""
    local = F.substring_index(_col(c), "@", 1)
    return F.try_element_at(F.split(local, r"\.", -1), F.lit(n)) if n > 1 else F.substring_index(local, ".", 1)
