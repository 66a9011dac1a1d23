"""Geolocation points that lie far from the others of their zip code.

Points that are dense, with enough others near them, and near each other form clusters. An
outlier is near no point of its zip code's largest cluster.

To find what is near without comparing all points of a zip code, places are put on a grid
in space, of cubes as wide as the distance: what is near a place lies in its cube or in one
of those around it, also at the poles and the date line. Rows of one place are counted first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import number
from curata.operators.components import components

EARTH_KM = 6371.0
NEAR_KM = 5.0
DENSE_POINTS = 4

_PLACE = ["zip_code", "latitude", "longitude"]


def _near_places(places: DataFrame, near_km: float) -> DataFrame:
    """``a`` and ``b``, places of one zip code near each other (and each with itself), and the ``points`` of ``b``."""
    lat, lng = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    # A little wider than the distance, so that rounding cannot move a place out of reach.
    cells = {axis: F.floor(at * EARTH_KM / (near_km * 1.000001)) for axis, at in axes.items()}
    placed = places.select("zip_code", F.struct(*_PLACE).alias("place"), "points", *(c.alias(n) for n, c in cells.items()))
    around = placed.withColumnsRenamed({"place": "b"})
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    pairs = placed.select("zip_code", F.col("place").alias("a"), *axes).join(around, ["zip_code", *axes])
    up, across = (F.radians(F.col(f"b.{c}") - F.col(f"a.{c}")) / 2 for c in ("latitude", "longitude"))
    level = F.cos(F.radians("a.latitude")) * F.cos(F.radians("b.latitude"))
    apart = 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), F.sin(up) ** 2 + level * F.sin(across) ** 2)))
    return pairs.where(apart <= near_km).select("a", "b", "points")


def geolocation_outliers(
    geo: DataFrame, store: Callable[[DataFrame], DataFrame], near_km: float = NEAR_KM, dense_points: int = DENSE_POINTS
) -> DataFrame:
    """Each distinct point as landed, with the points near it and whether it is an outlier.

    Points without usable coordinates are left out. ``is_outlier`` is null in zip codes
    without a cluster. ``store`` writes a table and reads it back.
    """
    landed = geo.groupBy("zip_code", "lat", "lng").agg(F.count(F.lit(1)).alias("points")).withColumns(
        {"latitude": number("lat") + 0.0, "longitude": number("lng") + 0.0}
    ).where("zip_code IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180")
    places = landed.groupBy(*_PLACE).agg(F.sum("points").alias("points"))
    near = store(_near_places(places, near_km))
    counts = store(near.groupBy("a").agg(F.sum("points").alias("near_points")))
    dense = counts.where(F.col("near_points") >= dense_points).select("a")
    links = near.select("a", "b").join(dense, "a").join(dense.withColumnRenamed("a", "b"), "b").select("a", "b")
    clusters = components(links, store)

    sized = places.withColumn("node", F.struct(*_PLACE)).join(clusters, "node").groupBy("root").agg(F.sum("points").alias("size"))
    largest = sized.groupBy(F.col("root.zip_code").alias("zip_code")).agg(F.max("size").alias("largest"))
    main = sized.withColumn("zip_code", F.col("root.zip_code")).join(largest, "zip_code").where("size = largest").select("root")
    central = clusters.join(main, "root").select(F.col("node").alias("b"))
    reached = near.join(central, "b").select("a").distinct().withColumn("reached", F.lit(True))
    judged = counts.join(reached, "a", "left").select("a.*", "near_points", F.coalesce("reached", F.lit(False)).alias("reached"))
    return (
        landed.join(judged, _PLACE).join(largest, "zip_code", "left")
        .select("zip_code", "lat", "lng", "points", "near_points", F.when(F.col("largest").isNotNull(), ~F.col("reached")).alias("is_outlier"))
    )
