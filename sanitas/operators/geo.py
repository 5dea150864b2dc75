"""Gazetteer lookups: nearest point within a radius, and filling cells from a patch.

The nearest-point search never pairs every probe with every point. Points are placed on
a grid whose cells are at least the radius wide (rows of fixed latitude height, cells
widened with latitude), each probe looks at the 3 x 3 cells around it, and the
candidates are an equi-join on the cell followed by an exact great-circle filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.geo import cell_height_deg, cell_width_deg, cells_in_row, grid_cell, grid_row, haversine_m


def nearest_within(probes: DataFrame, points: DataFrame, radius_m: float,
                   lat: str = "latitude", lon: str = "longitude", point_id: str = "point_id",
                   values: list[str] | None = None) -> DataFrame:
    """For each distinct (lat, lon) probe with both coordinates, the nearest point within
    ``radius_m`` (ties by smallest ``point_id``) with its ``values`` and ``distance_m``;
    nulls when no point is that close."""
    values = values or []
    height = cell_height_deg(radius_m)
    p = probes.select(lat, lon).where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()
    pts = points.select(F.col(point_id).alias("_pid"), F.col(lat).alias("_plat"), F.col(lon).alias("_plon"),
                        *[F.col(v).alias(f"_pv_{v}") for v in values])
    pts = (pts.withColumn("_row", grid_row(F.col("_plat"), height))
              .withColumn("_cell", grid_cell(F.col("_plon"), cell_width_deg(F.col("_row"), height))))
    probe_row = grid_row(F.col(lat), height)
    keyed = (p.withColumn("_dr", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
              .withColumn("_row", probe_row + F.col("_dr"))
              .withColumn("_w", cell_width_deg(F.col("_row"), height))
              .withColumn("_n", cells_in_row(F.col("_w")))
              .withColumn("_at", grid_cell(F.col(lon), F.col("_w")))
              # A row of one or two cells has some of its neighbours twice.
              .withColumn("_cell", F.explode(F.array_distinct(F.array(*[F.pmod(F.col("_at") + k, F.col("_n")) for k in (-1, 0, 1)]))))
              .select(lat, lon, "_row", "_cell"))
    cand = keyed.join(pts, ["_row", "_cell"]).withColumn(
        "_d", haversine_m(F.col(lat), F.col(lon), F.col("_plat"), F.col("_plon"))).where(F.col("_d") <= radius_m)
    best = cand.groupBy(lat, lon).agg(F.min(F.struct(
        F.col("_d").alias("d"), F.col("_pid").alias("pid"), *[F.col(f"_pv_{v}").alias(v) for v in values])).alias("_b"))
    return p.join(best, [lat, lon], "left").select(
        lat, lon, F.col("_b.pid").alias(point_id), *[F.col(f"_b.{v}").alias(v) for v in values],
        F.col("_b.d").alias("distance_m"))


def fill_from(df: DataFrame, patch: DataFrame, keys: list[str], fills: dict[str, str],
              eligible=None) -> DataFrame:
    """Fill null cells of ``df`` from ``patch`` (unique on ``keys``), never overwriting.

    ``fills`` maps a target column of ``df`` to a patch column; key comparison is
    null-safe. With ``eligible``, only matching rows are joined and the rest pass through
    without a shuffle.
    """
    if eligible is not None:
        cond_rows = F.coalesce(eligible, F.lit(False))
        return df.where(~cond_rows).unionByName(fill_from(df.where(cond_rows), patch, keys, fills))
    p = patch.select(*[F.col(k).alias(f"_fk_{k}") for k in keys],
                     *[F.col(src).alias(f"_fv_{dst}") for dst, src in fills.items()])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_fk_{k}"))
        cond = part if cond is None else cond & part
    joined = df.join(p, cond, "left")
    for dst in fills:
        joined = joined.withColumn(dst, F.coalesce(F.col(dst), F.col(f"_fv_{dst}")))
    return joined.select(*df.columns)
