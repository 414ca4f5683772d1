"""Text codes as exported by probes and OSS systems.

Record feeds carry numeric codes as text: ``'09'``, ``' 9'``, ``''`` and
``\\N`` all occur.  A code is read as an integer only when the text, with
surrounding white space removed, is a whole decimal number (leading zeros
and a sign allowed); anything else, blank and NULL become NULL.  Codes are
parsed once per query, so every later comparison is an integer comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
BLANK = r"^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_int(c: Column | str) -> Column:
    """Integer value of a text code, or NULL when the text is not a whole number.

    Spark's text-to-integer ``try_cast`` trims surrounding white space,
    accepts a sign and leading zeros, and gives NULL for fractions,
    exponents, other text and out-of-range values, which is exactly this
    rule; it needs no regular expression per row.  ``WHOLE_NUMBER`` states
    the same rule as a pattern, for validity checks.
    """
    return _col(c).try_cast("int")


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and text made only of white space."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK)


def is_present(c: Column | str) -> Column:
    """True when the text is neither NULL nor blank."""
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    """NULL where the text is '' or only white space, else the text unchanged."""
    c = _col(c)
    return F.when(~c.rlike(BLANK), c)


def row_digest(columns: list[str]) -> Column:
    """A SHA-256 digest of the columns that is equal only for equal rows, NULL equal to NULL.

    Values are digested as text, which tells timestamps apart to the microsecond.
    """
    return F.unhex(F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256))
