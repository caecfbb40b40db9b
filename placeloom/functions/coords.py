"""Coordinate expressions: presence, parsing, the document point rule, and
great-circle distance. All are built-in column expressions (JVM-side,
inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for every distance.
EARTH_RADIUS_KM = 6371.0088

# A coordinate text that parses: optionally signed decimal with optional
# fraction and exponent, or NaN / Infinity; surrounding spaces are ignored.
NUMBER_PATTERN = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"

LABEL_PAIR = ("lbl_latitude", "lbl_longitude")
GEOMETRY_PAIR = ("geom_latitude", "geom_longitude")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c) -> Column:
    """Non-null and not blank."""
    c = _col(c).cast("string")
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def parses(c) -> Column:
    """True when the text is a number under NUMBER_PATTERN (null for null input)."""
    return _col(c).cast("string").rlike(NUMBER_PATTERN)


def parse_number(c) -> Column:
    """The number a coordinate text holds, or null when it does not parse."""
    c = _col(c).cast("string")
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def pair_present(pair=LABEL_PAIR) -> Column:
    return is_present(pair[0]) & is_present(pair[1])


def pair_parses(pair=LABEL_PAIR) -> Column:
    return F.coalesce(parses(pair[0]) & parses(pair[1]), F.lit(False))



def point(lat: Column, lon: Column) -> Column:
    return F.struct(lat.cast("double").alias("lat"), lon.cast("double").alias("lon"))


def origin() -> Column:
    return point(F.lit(0.0), F.lit(0.0))


def geometry_point() -> Column:
    """Geometry pair alone: two parsed numbers, else 0, 0."""
    lat, lon = parse_number(GEOMETRY_PAIR[0]), parse_number(GEOMETRY_PAIR[1])
    return F.when(lat.isNotNull() & lon.isNotNull(), point(lat, lon)).otherwise(origin())



# Columns added by with_point_parts: the four coordinate texts parsed once,
# and whether each pair is present.
PART_COLUMNS = ("_lbl_lat", "_lbl_lon", "_geo_lat", "_geo_lon", "_lbl_present", "_geo_present")


def point_parts() -> list[Column]:
    """Parsed coordinate values and pair presence, as columns to add once so
    that the point rules below read them instead of re-parsing the text."""
    return [
        parse_number(LABEL_PAIR[0]).alias("_lbl_lat"),
        parse_number(LABEL_PAIR[1]).alias("_lbl_lon"),
        parse_number(GEOMETRY_PAIR[0]).alias("_geo_lat"),
        parse_number(GEOMETRY_PAIR[1]).alias("_geo_lon"),
        pair_present(LABEL_PAIR).alias("_lbl_present"),
        pair_present(GEOMETRY_PAIR).alias("_geo_present"),
    ]


def point_from_parts(clean: bool = False) -> tuple[Column, Column]:
    """(lat, lon) of a document from the point_parts columns.

    Export form: the label pair when present (0, 0 if it does not parse),
    else the geometry pair when present (0, 0 if it does not parse), else
    0, 0. Clean form: a parsed label pair that is not 0, 0, else a parsed
    geometry pair, else null. A parsed value is never null, and a value that
    parses is never blank.
    """
    la, lo, ga, go = (F.col(c) for c in PART_COLUMNS[:4])
    lbl_ok = la.isNotNull() & lo.isNotNull()
    geo_ok = ga.isNotNull() & go.isNotNull()
    zero = F.lit(0.0)
    if clean:
        use_lbl = lbl_ok & ~((la == 0) & (lo == 0))
        return (
            F.when(use_lbl, la).when(geo_ok, ga),
            F.when(use_lbl, lo).when(geo_ok, go),
        )
    lp, gp = F.col("_lbl_present"), F.col("_geo_present")
    return (
        F.when(lp, F.when(lbl_ok, la).otherwise(zero)).when(gp, F.when(geo_ok, ga).otherwise(zero)).otherwise(zero),
        F.when(lp, F.when(lbl_ok, lo).otherwise(zero)).when(gp, F.when(geo_ok, go).otherwise(zero)).otherwise(zero),
    )


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of EARTH_RADIUS_KM."""
    lat1, lon1, lat2, lon2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(
        F.sin((lon2 - lon1) / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def is_finite(c) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
