"""Lenient readers for the text fields of the extracts.

Every reader returns NULL for a value it cannot read instead of failing the
job, so a handful of malformed rows never stop a run over billions. Each one
checks the text's shape with a regular expression first: Spark's casts accept
forms the extracts must not (surrounding spaces, ``+5``, ``NaN``) and its date
parser accepts two-digit and five-digit years in some patterns.

All readers are built-in expressions and stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/four-digit year, month and day with one or two digits.
DATE_TOKEN_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# An optional minus sign followed by decimal digits.
INTEGER_PATTERN = r"^-?[0-9]+$"
# The same with an optional plus or minus sign.
SIGNED_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Whole dollars once '$' and ',' are removed.
DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(c: Column | str) -> Column:
    """Text up to the first space, or all of it when there is none."""
    return F.substring_index(_col(c), " ", 1)


def report_date(c: Column | str) -> Column:
    """Date from the first space-separated token read as month/day/year.

    ``03/04/2015 12:00:00 AM``, ``3/4/2015 0:00`` and ``03/04/2015`` all give
    2015-03-04. Impossible dates (``02/30/2015``), two-digit years, other
    orders (``2017-04-05``), blanks and NULL give NULL.
    """
    token = first_token(c)
    return F.when(token.rlike(DATE_TOKEN_PATTERN), F.try_to_date(token, "M/d/yyyy"))


def is_unreadable_date(c: Column | str) -> Column:
    """True for a non-NULL text that :func:`report_date` cannot read."""
    return _col(c).isNotNull() & report_date(c).isNull()


def strict_int(c: Column | str) -> Column:
    """32-bit integer from an optional minus sign and digits, else NULL.

    ``07`` is 7; ``12.7``, ``x``, `` 5`` and values out of range are NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def signed_int(c: Column | str) -> Column:
    """:func:`strict_int` that also reads a plus sign (``+7`` is 7)."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_PATTERN), c.try_cast("int"))


def decimal(c: Column | str) -> Column:
    """Double from a plain decimal number, else NULL (``0`` is 0.0)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def whole_dollars(c: Column | str) -> Column:
    """Integer dollars from money text such as ``$33,887``.

    Every ``$`` and ``,`` is removed; what remains must be digits only, so
    ``$250,000+`` and NULL give NULL.
    """
    stripped = F.regexp_replace(_col(c), r"[$,]", "")
    return F.when(stripped.rlike(DIGITS_PATTERN), stripped.try_cast("int"))


def zip5(c: Column | str) -> Column:
    """ZIP code before the first ``-`` (``96652-1234`` is ``96652``)."""
    return F.substring_index(_col(c), "-", 1)
