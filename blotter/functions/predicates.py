"""Row predicates shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weapon codes of the firearm family start with '1' and have three characters.
FIREARM_PREFIX = "1"
WEAPON_CODE_LENGTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_family(c: Column | str, prefix: str = FIREARM_PREFIX, width: int = WEAPON_CODE_LENGTH) -> Column:
    """Code starts with ``prefix`` and has exactly ``width`` characters.

    ``102`` and ``1A2`` pass; ``102.0``, ``10``, ``1020`` and NULL do not.
    The prefix test is pushed down to the Parquet scan.
    """
    c = _col(c)
    return c.startswith(prefix) & (F.length(c) == width)


def valid_point(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """A usable point of the city: numeric latitude > 0 and longitude < 0.

    Unknown points are stored as ``0``/``0`` or NULL and fail.
    """
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & (lat > 0) & (lon < 0)
