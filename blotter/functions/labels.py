"""Labels derived from codes: parts of the day and victim descent."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim descent codes of the incident extracts and their labels.
DESCENT_LABELS: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}

# Half-open [start, end) ranges of HHmm text for each part of the day; any
# other text, NULL included, is night.
DAY_PARTS: tuple[tuple[str, str, str], ...] = (
    ("morning", "0500", "1200"),
    ("afternoon", "1200", "1700"),
    ("evening", "1700", "2100"),
)
NIGHT = "night"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_part(c: Column | str, parts=DAY_PARTS, otherwise: str = NIGHT) -> Column:
    """Part of the day of an ``HHmm`` text, compared as text.

    The comparison is by character codes, as the extracts have always been
    read: unpadded ``930`` sorts after ``2100`` and is night, ``130`` sorts
    inside the afternoon range. NULL is night.
    """
    c = _col(c)
    expr = None
    for label, start, end in parts:
        cond = (c >= F.lit(start)) & (c < F.lit(end))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def descent_label(c: Column | str, labels: dict[str, str] = DESCENT_LABELS) -> Column:
    """Label of a descent code; other codes keep their text, NULL stays NULL.

    Matching is exact and case-sensitive.
    """
    c = _col(c)
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.coalesce(F.try_element_at(mapping, c), c)


def has_known_descent(c: Column | str) -> Column:
    """True when the descent field is neither NULL nor empty text."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))
