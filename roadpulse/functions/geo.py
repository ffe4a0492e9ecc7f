"""Geospatial expressions for ``"lat,lon"`` strings, map zones and distances."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

EARTH_RADIUS_M = 6_371_000

_NUMBER_PATTERN = r" *-?[0-9]+(?:\.[0-9]+)? *"
_COORDS_PATTERN = rf"\A{_NUMBER_PATTERN},{_NUMBER_PATTERN}\z"
_Z_ORDER_BITS = 24


def has_valid_coords(coords: str = "coords") -> Column:
    """Check that the string consists of exactly two comma-separated plain decimal numbers."""
    return expr(f"coalesce({coords} RLIKE r'{_COORDS_PATTERN}', false)")


def parse_coords(coords: str = "coords") -> dict[str, Column]:
    """Parse a coordinate string into ``lat`` and ``lon``, both null if the string is invalid."""
    lat, lon = _convert_coords(coords, lambda number: f"try_cast({number} AS double)")
    return {"lat": lat, "lon": lon}


def zone_columns(coords: str = "coords") -> dict[str, Column]:
    """Return ``zone_lat`` and ``zone_lon``, which identify the 0.01-degree grid cell containing the point."""
    lat, lon = _convert_coords(coords, _floor_hundredths)
    return {"zone_lat": lat, "zone_lon": lon}


def is_valid_lat_lon(lat: str = "lat", lon: str = "lon") -> Column:
    return expr(f"abs({lat}) <= 90 AND abs({lon}) <= 180")


def great_circle_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    lat_term = f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat})) * cos(radians({other_lat})) * {lon_term}"
    )
    return expr(f"2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D)))")


def cartesian_m(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which avoids special cases at the poles and antimeridian."""
    parallel_radius = f"{EARTH_RADIUS_M} * cos(radians({lat}))"
    return {
        "x": expr(f"{parallel_radius} * cos(radians({lon}))"),
        "y": expr(f"{parallel_radius} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }


def z_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Compute a point's Z-order (Morton) code, a sort key that largely preserves spatial locality."""

    def spread_bits(degrees: str) -> str:
        # Parsing the binary digits as base 4 inserts a zero bit before each of them.
        return f"bigint(conv(bin(floor(({degrees} + 180) / 360 * {2**_Z_ORDER_BITS - 1})), 4, 10))"

    return expr(f"2 * {spread_bits(lon)} + {spread_bits(lat)}")


def _convert_coords(coords: str, convert: Callable[[str], str]) -> list[Column]:
    numbers = (f"trim(substring_index({coords}, ',', {side}))" for side in (1, -1))
    return [when(has_valid_coords(coords), expr(convert(number))) for number in numbers]


def _floor_hundredths(number: str) -> str:
    """Build SQL for ``floor(100 * number)`` from the string's digits, since doubles would put 0.29 in zone 28."""
    integer_part = f"substring_index({number}, '.', 1)"
    fractional_part = f"split_part({number}, '.', 2)"
    truncated = f"try_cast({integer_part} || rpad({fractional_part}, 2, '0') AS bigint)"
    is_negative_with_remainder = (
        f"startswith({number}, '-') AND btrim(substr({fractional_part}, 3), '0') != ''"
    )
    return f"try_subtract({truncated}, int({is_negative_with_remainder}))"
