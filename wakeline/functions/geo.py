"""Great-circle geometry. A position is a struct with ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_NM = 3440.065

# No racing boat sustains a higher speed, so anything faster is a data error.
MAX_SPEED_KTS = 45
MAX_DAY_RUN_NM = 24 * MAX_SPEED_KTS


def is_valid_position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check that both coordinates are in range. NaN is treated as invalid."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def _to_radians(position: Column) -> tuple[Column, Column]:
    return F.radians(position["latitude"]), F.radians(position["longitude"])


def distance_nm(start: Column, end: Column) -> Column:
    """Compute the great-circle distance in nautical miles using the haversine formula."""
    (lat1, lon1), (lat2, lon2) = _to_radians(start), _to_radians(end)
    sin_half_dlat = F.sin((lat2 - lat1) / 2)
    sin_half_dlon = F.sin((lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(lat1) * F.cos(lat2) * sin_half_dlon * sin_half_dlon
    )
    return F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_NM
    )


def compass_degrees(east: Column | str, north: Column | str) -> Column:
    """Return a vector's direction in degrees clockwise from north, in the range [0, 360)."""
    return (F.degrees(F.atan2(east, north)) + 360) % 360


def initial_bearing(start: Column, end: Column) -> Column:
    """Compute the initial great-circle bearing from ``start`` to ``end``."""
    (lat1, lon1), (lat2, lon2) = _to_radians(start), _to_radians(end)
    dlon = lon2 - lon1
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(dlon)
    return compass_degrees(F.sin(dlon) * F.cos(lat2), north)


def dateline_shift(from_longitude: Column, to_longitude: Column) -> Column:
    """Return the offset (-360, 0 or 360) to add to ``to_longitude`` for the shortest path."""
    dlon = to_longitude.cast("double") - from_longitude
    return F.when(dlon > 180, -360).when(dlon < -180, 360).otherwise(0)


def wrap_longitude(longitude: Column) -> Column:
    """Wrap a longitude into [-180, 180). It must be at most 360 degrees out of range."""
    lon_shift = F.when(longitude >= 180, -360).when(longitude < -180, 360).otherwise(0)
    return longitude + lon_shift


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` columns on the unit sphere.

    These coordinates have no discontinuities at the poles or the antimeridian.
    """
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
