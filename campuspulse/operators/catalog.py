"""Building and room directories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def building_directory(buildings: DataFrame, building_id: str | None = None) -> DataFrame:
    """Buildings (or one by id), ordered by name then id."""
    if building_id is not None:
        buildings = buildings.filter(F.col("building_id") == building_id)
    return buildings.select("building_id", "name", "floors", "address").orderBy("name", "building_id")


def room_directory(rooms: DataFrame, room_id: str | None = None, building_id: str | None = None) -> DataFrame:
    """Rooms filtered by id and/or building, ordered by building, floor, name and id."""
    if room_id is not None:
        rooms = rooms.filter(F.col("room_id") == room_id)
    if building_id is not None:
        rooms = rooms.filter(F.col("building_id") == building_id)
    return rooms.select("room_id", "name", "building_id", "floor", "capacity", "room_type").orderBy(
        "building_id", "floor", "name", "room_id")
