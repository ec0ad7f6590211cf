"""Pairs of places within a distance of each other, over all of the globe.

Places are put into cubes of a grid through the globe, a little wider than the
distance.  Two places in reach of each other are in the same or in touching
cubes, at the poles and at the date line as anywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def on_globe(latitude: str, longitude: str) -> Column:
    """Whether the coordinates, in degrees, exist; false for nulls."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half_lat, half_lon = (a - b) / 2, (F.radians(lon_a) - F.radians(lon_b)) / 2
    chord = F.pow(F.sin(half_lat), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lon), F.lit(2))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def with_cell(places: DataFrame, within_m: float) -> DataFrame:
    """Add the grid ``cell`` of each place(latitude, longitude)."""
    lat, lon, side = F.radians("latitude"), F.radians("longitude"), within_m * 1.001
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return places.withColumn("cell", F.struct(*[
        F.floor(axis * EARTH_RADIUS_M / side).alias(name) for axis, name in zip(axes, "xyz")]))


def cells_in_reach(placed: DataFrame) -> DataFrame:
    """Each place once for every cell around it that holds any place, its own included."""
    around = placed
    for axis in "xyz":
        around = around.withColumn(f"_{axis}", F.explode(F.array(*[
            F.col(f"cell.{axis}") + step for step in (-1, 0, 1)])))
    around = around.withColumn("cell", F.struct(*[F.col(f"_{axis}").alias(axis) for axis in "xyz"]))
    return around.drop("_x", "_y", "_z").join(placed.select("cell").distinct(), "cell", "left_semi")


def nearby_shared(pairs: DataFrame, places: DataFrame, within_m: float) -> DataFrame:
    """(item_a, item_b, distance_m, shared) of items in reach of each other that share a basket.

    ``pairs(basket_id, item)`` is distinct and ``places(item, latitude, longitude)``
    has a row per item.  Items meet by basket and cell together, so neither a
    crowded cell nor a large basket is paired with itself as a whole.
    """
    placed = with_cell(places, within_m)
    first = pairs.join(placed, "item").select(
        "basket_id", "cell", F.col("item").alias("item_a"), F.col("latitude").alias("_lat_a"),
        F.col("longitude").alias("_lon_a"))
    second = pairs.join(cells_in_reach(placed), "item").select(
        "basket_id", "cell", F.col("item").alias("item_b"), F.col("latitude").alias("_lat_b"),
        F.col("longitude").alias("_lon_b"))
    return (first.join(second, ["basket_id", "cell"]).where("item_a < item_b")
            .withColumn("distance_m", distance_m("_lat_a", "_lon_a", "_lat_b", "_lon_b"))
            .where(F.col("distance_m") <= within_m)
            .groupBy("item_a", "item_b", "distance_m").agg(F.count("*").alias("shared")))
