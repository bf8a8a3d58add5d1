"""Kerbline: batch and streaming taxi-trip analytics on Spark."""

from kerbline.functions.geo import CITY, BoundingBox, Point
from kerbline.operators.cleaning import prepare
from kerbline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from kerbline.sources.trip_files import read_trip_files

__all__ = [
    "CITY",
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "BoundingBox",
    "Point",
    "prepare",
    "read_trip_files",
]
