"""Column-level decoders built only from built-in Spark expressions (no Python UDFs)."""

from citystar.functions.codes import port_name, port_region, state_from_region
from citystar.functions.coordinates import (
    haversine_km,
    hemisphere_degrees,
    latitude_from_text,
    longitude_from_text,
    pair_latitude,
    pair_longitude,
)
from citystar.functions.dates import compact_date, day_offset_date, folder_date, iso_weekday
from citystar.functions.keys import md5_key
from citystar.functions.numbers import decimal, truncated
from citystar.functions.text import piece, strip_white_space

__all__ = [
    "port_name", "port_region", "state_from_region", "haversine_km", "hemisphere_degrees",
    "latitude_from_text", "longitude_from_text", "pair_latitude", "pair_longitude",
    "compact_date", "day_offset_date", "folder_date", "iso_weekday", "md5_key", "decimal",
    "truncated", "piece", "strip_white_space",
]
