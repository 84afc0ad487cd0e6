"""Geospatial column expressions. A position is a struct of ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
POSITION = "struct<latitude: double, longitude: double>"


def haversine_km(a: str, b: str) -> Column:
    """Return the haversine distance in km between two position columns; exactly 0 for equal positions."""

    def haversine(angle: str) -> str:
        return f"pow(sin(radians({b}.{angle} - {a}.{angle}) / 2), 2)"

    cosines = f"cos(radians({a}.latitude)) * cos(radians({b}.latitude))"
    half_chord = f"sqrt({haversine('latitude')} + {cosines} * {haversine('longitude')})"
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(least({half_chord}, 1D))")


def cartesian_km(position: str) -> dict[str, Column]:
    """Convert a position to Cartesian ``x``, ``y`` and ``z``, which are continuous at the poles and antimeridian."""
    latitude = f"radians({position}.latitude)"
    longitude = f"radians({position}.longitude)"
    return {
        "x": F.expr(f"{EARTH_RADIUS_KM} * cos({latitude}) * cos({longitude})"),
        "y": F.expr(f"{EARTH_RADIUS_KM} * cos({latitude}) * sin({longitude})"),
        "z": F.expr(f"{EARTH_RADIUS_KM} * sin({latitude})"),
    }


def z_order(position: str) -> Column:
    """Return a position's Z-order index, which mostly preserves spatial locality, at about one-metre resolution."""
    row = f"floor(({position}.latitude + 90) * 1e5)"
    column = f"floor(({position}.longitude + 180) * 1e5)"
    # Interleave the bits: parsing a binary string as base 4 moves bit i to bit 2i.
    return F.expr(
        f"2 * CAST(conv(bin({row}), 4, 10) AS bigint) + CAST(conv(bin({column}), 4, 10) AS bigint)"
    )
