"""Readers of the raw inputs: monthly trip records, the zone lookup text,
bucket listings, landing requests and the contract registry."""

from tripyard.sources.trips import (
    raw_trips,
    standardized_fleet,
    standardized_trips,
    trip_facts,
    read_table,
)
from tripyard.sources.zones import parse_zone_lines, zone_attributes

__all__ = [
    "raw_trips",
    "standardized_fleet",
    "standardized_trips",
    "trip_facts",
    "read_table",
    "parse_zone_lines",
    "zone_attributes",
]
