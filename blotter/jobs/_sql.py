"""Building blocks of the SQL statements that state each job's result.

The statements are DuckDB SQL over the stored tables registered as
views under their own names (``reports_early``, ``reports_late``, ``revgeo``,
``zip_income``, ``stations``). They restate the rules of the jobs
independently of Spark, and the test suite compares each job with its
statement.
"""

from __future__ import annotations

from blotter.functions.geodesy import WGS84_A_KM, WGS84_E2
from blotter.functions.labels import DAY_PARTS, DESCENT_LABELS, NIGHT
from blotter.schema import REPORT_COLUMNS


def date_of(c: str) -> str:
    tok = f"split_part({c}, ' ', 1)"
    return (
        f"(CASE WHEN regexp_full_match({tok}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({tok}, '%m/%d/%Y') AS DATE) END)"
    )


def int_of(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def signed_of(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def double_of(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST({c} AS DOUBLE) END)"
    )


def dollars_of(c: str) -> str:
    s = f"regexp_replace({c}, '[$,]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def zip5_of(c: str) -> str:
    return f"split_part({c}, '-', 1)"


def day_part_of(c: str) -> str:
    arms = " ".join(
        f"WHEN {c} >= '{lo}' AND {c} < '{hi}' THEN '{label}'" for label, lo, hi in DAY_PARTS
    )
    return f"(CASE {arms} ELSE '{NIGHT}' END)"


def label_of(c: str) -> str:
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DESCENT_LABELS.items())
    return f"(CASE {c} {arms} ELSE {c} END)"


def known_descent(c: str = "vict_descent") -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def firearm(c: str = "weapon_used_cd") -> str:
    return f"(starts_with({c}, '1') AND length({c}) = 3)"


def valid_point(lat: str = "lat", lon: str = "lon") -> str:
    return f"({lat} > 0 AND {lon} < 0)"


def _ecef(lat: str, lon: str) -> tuple[str, str, str]:
    phi, lam = f"radians({lat})", f"radians({lon})"
    n = f"({WGS84_A_KM!r} / sqrt(1.0 - {WGS84_E2!r} * sin({phi}) * sin({phi})))"
    return (
        f"({n} * cos({phi}) * cos({lam}))",
        f"({n} * cos({phi}) * sin({lam}))",
        f"({n} * {1.0 - WGS84_E2!r} * sin({phi}))",
    )


def geodesic_of(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The closed-form ellipsoidal distance (km), as in the Spark expression."""
    p, q = _ecef(lat1, lon1), _ecef(lat2, lon2)
    chord2 = " + ".join(f"(({a}) - ({b})) * (({a}) - ({b}))" for a, b in zip(p, q))
    phi_m = f"radians(({lat1} + {lat2}) / 2.0)"
    w2 = f"(1.0 - {WGS84_E2!r} * sin({phi_m}) * sin({phi_m}))"
    n = f"({WGS84_A_KM!r} / sqrt({w2}))"
    q = f"({1.0 - WGS84_E2!r} / {w2})"
    dphi = f"radians({lat2} - {lat1})"
    east = f"(cos({phi_m}) * radians({lon2} - {lon1}))"
    qa = f"({q} * ({dphi} * {dphi}))"
    b = f"({east} * {east})"
    den = f"({qa} + {b})"
    radius = f"(CASE WHEN {den} > 0 THEN {n} * ({q} * {qa} + {b}) / {den} ELSE {n} END)"
    return f"(2.0 * {radius} * asin(least(1.0, sqrt({chord2}) / (2.0 * {radius}))))"


MERGED = "(SELECT * FROM reports_early UNION ALL SELECT * FROM reports_late)"

_TYPED = {
    "date_rptd": date_of("date_rptd"),
    "date_occ": date_of("date_occ"),
    "vict_age": int_of("vict_age"),
    "lat": double_of("lat"),
    "lon": double_of("lon"),
}


def curated_of(source: str) -> str:
    """Five typed columns, the rest as found, every row kept."""
    columns = ", ".join(f"{_TYPED[c]} AS {c}" if c in _TYPED else c for c in REPORT_COLUMNS)
    return f"(SELECT {columns} FROM {source})"


CURATED = curated_of(MERGED)

# Firearm rows with a usable point and their report year.
FIREARM_POINTS = (
    f"(SELECT *, CAST(year(date_rptd) AS INTEGER) AS year FROM {CURATED} "
    f"WHERE {firearm()} AND {valid_point()})"
)

STATIONS = (
    f"(SELECT {signed_of('prec')} AS prec, division, {double_of('y')} AS station_lat, "
    f"{double_of('x')} AS station_lon FROM stations)"
)

ASSIGNED_PAIRS = (
    f"(SELECT f.dr_no, f.area, f.lat, f.lon, f.year, s.prec, s.division, "
    f"{geodesic_of('f.lat', 'f.lon', 's.station_lat', 's.station_lon')} AS distance_km "
    f"FROM {FIREARM_POINTS} f JOIN {STATIONS} s ON {signed_of('f.area')} = s.prec)"
)

ALL_PAIRS = (
    f"(SELECT f.dr_no, f.area, f.year, s.prec, s.division, "
    f"{geodesic_of('f.lat', 'f.lon', 's.station_lat', 's.station_lon')} AS distance_km "
    f"FROM {FIREARM_POINTS} f CROSS JOIN {STATIONS} s)"
)

POINT_LOOKUP = (
    f"(SELECT {double_of('lat')} AS lat, {double_of('lon')} AS lon, zipcode, "
    f"{zip5_of('zipcode')} AS zip5 FROM revgeo)"
)

INCOMES = f"(SELECT zip_code, income_text, {dollars_of('income_text')} AS income FROM zip_income)"


def extremes(k: int) -> str:
    """end, rank, zip_code, income of the k lowest and k highest incomes."""
    return (
        "(SELECT * FROM ("
        "SELECT 'low' AS \"end\", CAST(row_number() OVER (ORDER BY income ASC, zip_code ASC) AS INTEGER) AS rank, "
        f"zip_code, income FROM {INCOMES} WHERE income IS NOT NULL) WHERE rank <= {k} "
        "UNION ALL SELECT * FROM ("
        "SELECT 'high' AS \"end\", CAST(row_number() OVER (ORDER BY income DESC, zip_code ASC) AS INTEGER) AS rank, "
        f"zip_code, income FROM {INCOMES} WHERE income IS NOT NULL) WHERE rank <= {k})"
    )
