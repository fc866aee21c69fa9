"""Exact median of a value over the other points within a given radius of each point.

Points with identical coordinates form one site. Nearby sites have nearly the same peers, so they
are grouped into patches. Points within the radius of an entire patch are pre-aggregated into one
histogram shared by its sites. This is repeated for each small part of the patch, so only the
remaining points near the boundary need a per-site distance check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions import sphere
from lodgelens.functions.sphere import POSITION, TOLERANCE
from lodgelens.operators.joins import join_results, repartition_if_small
from lodgelens.operators.radius import radius_join
from lodgelens.operators.ranking import running_total
from lodgelens.workspace import materialize

SITES_PER_PART = 12
_HERE = ("_x", "_y", "_z")
_THERE = ("_u", "_v", "_w")
_SQUARED_CHORD = " + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in zip(_HERE, _THERE))


def peer_medians(
    points: DataFrame, value_col: str, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Add ``n_peers`` and the peers' ``median``, which is null if there are no peers.

    Peers are the other points within the radius that match on ``keys``. Points must have a
    unique ``id``, valid coordinates, and no nulls in ``value_col`` or ``keys``.
    """
    value_counts = materialize(
        points.groupBy(*keys, *POSITION, F.col(value_col).alias("_value")).agg(
            F.count("*").alias("_weight"), F.min("id").alias("id")
        )
    )
    sites = materialize(_assign_site_patches(value_counts, radius_km, keys))
    candidates = _patch_candidates(
        sites, repartition_if_small(value_counts, "id"), radius_km, keys
    )
    candidates = _part_candidates(sites, candidates, radius_km)
    middle_values = _middle_values(_site_histograms(sites, candidates, radius_km))
    site_stats = middle_values.join(sites.select("_site", *keys, *POSITION), "_site")

    # The histogram includes the point itself. Excluding it shifts later values down one rank.
    lower = F.when(F.col("_first") < F.col(value_col), F.col("_first")).otherwise(
        F.col("_second")
    )
    upper = F.when(F.col("_second") < F.col(value_col), F.col("_second")).otherwise(
        F.col("_third")
    )
    n_peers = F.col("n_peers")
    median = F.when(n_peers % 2 == 1, lower).when(n_peers > 0, lower / 2 + upper / 2)
    return join_results(points, site_stats, [*keys, *POSITION]).select(
        *points.columns, "n_peers", median.alias("median")
    )


def _assign_site_patches(
    value_counts: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Assign each ``_site`` to a ``_patch`` and ``_part``, and add the patch's enclosing circle.

    Patches are segments of a Z-order curve within one grid cell. Larger ones share more work but
    need more boundary checks; the costs balance when patch size grows as the cube root of the cell's.
    """
    sites = value_counts.groupBy(*keys, *POSITION).agg(F.min("id").alias("_site"))
    sites = sites.withColumns(
        {
            "_cell": sphere.grid_cell(*POSITION, radius_km),
            "_z": sphere.z_order(*POSITION),
        }
    )
    numbered = running_total(sites, [*keys, "_cell"], ["_z", "_site"], "_number")
    patch_window = Window.partitionBy(*keys, "_cell", "_stretch")
    patch_aggs = {
        "south": F.min("latitude"),
        "north": F.max("latitude"),
        "west": F.min("longitude"),
        "east": F.max("longitude"),
        "_patch": F.min("_site"),
    }
    return (
        numbered.withColumn("_stretch", F.expr("floor(pow(_number, 2 / 3) / 8)"))
        .withColumns({name: agg.over(patch_window) for name, agg in patch_aggs.items()})
        .withColumns(sphere.enclosing_circle())
        .withColumn("_part", F.expr(f"_number div {SITES_PER_PART}"))
        .select(
            "_patch",
            "_part",
            "_site",
            *keys,
            *POSITION,
            "mid_lat",
            "mid_lon",
            "spread_km",
        )
    )


def _patch_candidates(
    sites: DataFrame, value_counts: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Find each patch's candidate peers, aggregating guaranteed matches at the patch centre."""
    circles = sites.filter("_site = _patch").select(
        "_patch",
        *keys,
        "spread_km",
        F.col("mid_lat").alias("centre_lat"),
        F.col("mid_lon").alias("centre_lon"),
        ((F.col("spread_km") + radius_km) * (1 + TOLERANCE)).alias("radius_km"),
    )
    always_in_radius = F.col("distance") + F.col("spread_km") <= radius_km * (
        1 - TOLERANCE
    )
    lat = F.when(always_in_radius, F.col("centre_lat")).otherwise(F.col("latitude"))
    lon = F.when(always_in_radius, F.col("centre_lon")).otherwise(F.col("longitude"))
    return (
        radius_join(circles, value_counts, keys)
        .select("_patch", lat.alias("_lat"), lon.alias("_lon"), "_value", "_weight")
        .repartition("_patch")
        .groupBy("_patch", "_lat", "_lon", "_value")
        .agg(F.sum("_weight").alias("_weight"))
    )


def _part_candidates(
    sites: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Filter a patch's candidates for each of its parts, reusing the partitioning by patch."""
    parts = (
        sites.groupBy("_patch", "_part")
        .agg(*sphere.bounding_box(*POSITION))
        .withColumns(sphere.enclosing_circle())
        .withColumns(dict(zip(_HERE, sphere.unit_vector("mid_lat", "mid_lon"))))
    )
    chord = F.sqrt(F.expr(_SQUARED_CHORD))
    max_chord = sphere.chord_length(radius_km)
    margin = F.col("spread_km") / sphere.EARTH_RADIUS_KM + max_chord * TOLERANCE
    snapped_coords = {
        name: F.when(chord + margin <= max_chord, F.col(centre)).otherwise(F.col(name))
        for name, centre in (("_lat", "mid_lat"), ("_lon", "mid_lon"))
    }
    return (
        _with_unit_vectors(candidates)
        .join(parts.hint("merge"), "_patch")
        .filter(chord - margin <= max_chord)
        .withColumns(snapped_coords)
        .groupBy("_patch", "_part", "_lat", "_lon", "_value")
        .agg(F.sum("_weight").alias("_weight"))
    )


def _with_unit_vectors(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns(dict(zip(_THERE, sphere.unit_vector("_lat", "_lon"))))


def _site_histograms(
    sites: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Sum the ``_weight`` of each ``_value`` within the radius of each site."""
    site_vector = dict(zip(_HERE, sphere.unit_vector(*POSITION)))
    # Chord distance avoids trigonometry; only borderline cases fall back to haversine.
    squared_chord = F.expr(_SQUARED_CHORD)
    max_squared_chord = sphere.chord_length(radius_km) ** 2
    in_radius = (squared_chord <= max_squared_chord * (1 + TOLERANCE)) & (
        (squared_chord <= max_squared_chord * (1 - TOLERANCE))
        | (sphere.haversine_km(*POSITION, "_lat", "_lon") <= radius_km)
    )
    return (
        _with_unit_vectors(candidates)
        .join(sites.withColumns(site_vector).hint("merge"), ["_patch", "_part"])
        .filter(in_radius)
        .groupBy("_patch", "_part", "_site", "_value")
        .agg(F.sum("_weight").alias("_weight"))
    )


def _middle_values(histograms: DataFrame) -> DataFrame:
    """Return each site's ``n_peers`` and three consecutive values from its histogram's midpoint."""
    window = Window.partitionBy("_site", "_patch", "_part").orderBy("_value")
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_aggs = [
        F.expr(
            f"min(_value) FILTER (WHERE _so_far >= _total div 2 + {offset}) AS {name}"
        )
        for offset, name in enumerate(("_first", "_second", "_third"))
    ]
    return (
        histograms.withColumns(
            {
                "_so_far": F.sum("_weight").over(running_frame),
                "_total": F.sum("_weight").over(full_frame),
            }
        )
        .groupBy("_patch", "_part", "_site")
        .agg((F.max("_total") - 1).alias("n_peers"), *middle_aggs)
    )
