"""Small fixed lookups evaluated as map literals inside a projection.

A lookup with a proven, fixed size (rates, regions) is cheaper as a map
expression than as a join: it adds no exchange and no broadcast, and the
result is identical to a left join with a default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales region per (country, state); any pair not listed is 'Other'.
REGIONS: dict[str, dict[str, str]] = {
    "India": {
        "MH": "West", "GJ": "West", "RJ": "West",
        "KA": "South", "TN": "South", "TS": "South", "AP": "South", "KL": "South",
        "UP": "North", "WB": "North", "DL": "North",
    },
    "Australia": {"VIC": "SouthEast", "WA": "West", "NSW": "East", "QLD": "NorthEast"},
    "United Kingdom": {"ENG": "England", "WLS": "Wales", "NIR": "Northern Ireland", "SCT": "Scotland"},
    "United States": {
        "MA": "NorthEast", "NJ": "NorthEast", "NY": "NorthEast",
        "FL": "South", "TX": "South", "CA": "West",
    },
    "United Arab Emirates": {"AUH": "Abu Dhabi", "DU": "Dubai", "SHJ": "Sharjah"},
    "Singapore": {"SG": "Singapore"},
    "Canada": {"BC": "West", "AB": "West", "ON": "East", "QC": "East", "NS": "East", "IL": "Other"},
}

DEFAULT_REGION = "Other"


def map_literal(mapping: Mapping[str, object]) -> Column:
    """A ``map`` literal; nested dictionaries become nested maps."""
    items = []
    for key, value in mapping.items():
        items.append(F.lit(key))
        items.append(map_literal(value) if isinstance(value, Mapping) else F.lit(value))
    return F.create_map(*items)


def nested_lookup(keys: list[Column], mapping: Mapping[str, object]) -> Column:
    """Exact, case-sensitive lookup through nested maps; NULL on a miss or a NULL key."""
    out = map_literal(mapping)
    for key in keys:
        out = F.try_element_at(out, key)
    return out


def region_for(country: Column, state: Column, regions: Mapping | None = None) -> Column:
    """Region of a (country, state) pair, or ``Other``."""
    regions = REGIONS if regions is None else regions
    return F.coalesce(nested_lookup([country, state], regions), F.lit(DEFAULT_REGION))


def region_matched(country: Column, state: Column, regions: Mapping | None = None) -> Column:
    """True when the pair is in the region map (a mapping to ``Other`` counts as matched)."""
    regions = REGIONS if regions is None else regions
    return nested_lookup([country, state], regions).isNotNull()
