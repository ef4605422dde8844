"""Derive city and state code from a tagged place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma with the ASCII white space around it separates the parts of a place's full name.
PART_SEPARATOR = r"\s*,\s*"
TRAILING_EMPTY_PARTS = r"(\s*,\s*)+\z"


def city_state(place_type: Column, name: Column, full_name: Column) -> Column:
    """struct<city, stateCode> for a place; both are "" unless the place is a city named "City, ST".

    The full name is split at commas (with surrounding white space) and trailing empty parts are
    dropped. It must then have exactly two parts, the first equal to ``name`` (case-sensitive) and
    the type must be ``city``. Nothing is trimmed, so " Austin, TX" does not match and "Austin, TX "
    gives the state "TX ". Arguments must not be NULL (map NULL to "" first).
    """
    parts = F.split(F.regexp_replace(full_name, TRAILING_EMPTY_PARTS, ""), PART_SEPARATOR)
    ok = (F.size(parts) == 2) & (F.get(parts, 0) == name) & (place_type == F.lit("city"))
    return F.when(ok, F.struct(F.get(parts, 0).alias("city"), F.get(parts, 1).alias("stateCode"))).otherwise(
        F.struct(F.lit("").alias("city"), F.lit("").alias("stateCode"))
    )
