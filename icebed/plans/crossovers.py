"""How well the bed picks of different flights agree where the flights meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite
from icebed.operators.approaches import closest_approaches
from icebed.operators.cleaning import distinct_rows
from icebed.plans import sqltext as sq
from icebed.plans.flight_validation import flight_key
from icebed.sources.tables import surface_points

#: How far apart two flights may be at a crossover, in metres.
REACH = 1000.0


def crossovers(points: DataFrame, within: float = REACH) -> DataFrame:
    """(flight_a, flight_b, row_id_a, row_id_b, distance_m, bed_diff) of every two flights that come ``within`` reach:
    their closest two picks, and the bed at a minus the bed at b.

    Points without a flight, or whose place or pick is not finite, take no part; repeated rows count once."""
    rows = distinct_rows(points.select(C.ROW_ID, flight_key().alias("group"), "surf_x", "surf_y", C.TARGET))
    picks = rows.where((F.col("group") != "") & is_finite("surf_x") & is_finite("surf_y") & is_finite(C.TARGET))
    # The bed travels with the id, which comes first and alone decides ties.
    pick = F.struct(C.ROW_ID, F.col(C.TARGET).alias("bed")).alias("id")
    met = closest_approaches(picks.select("group", pick, F.col("surf_x").alias("x"), F.col("surf_y").alias("y")), within)
    return met.select(F.col("group_a").alias("flight_a"), F.col("group_b").alias("flight_b"), F.col("id_a.row_id").alias("row_id_a"),
                      F.col("id_b.row_id").alias("row_id_b"), "distance_m", (F.col("id_a.bed") - F.col("id_b.bed")).alias("bed_diff"))


def flight_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """The crossovers of all flights of the observations."""
    return crossovers(surface_points(spark, folder))


FLIGHT_CROSSOVERS_SQL = f"""
WITH p AS (SELECT DISTINCT row_id, upper(trim(flight)) AS flight, surf_x AS x, surf_y AS y, track_bed_target AS bed FROM surface_points
           WHERE trim(flight) <> '' AND {" AND ".join(sq.finite(c) for c in ("surf_x", "surf_y", C.TARGET))}),
near AS (SELECT a.flight AS flight_a, b.flight AS flight_b, a.row_id AS row_id_a, b.row_id AS row_id_b,
                sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_m, a.bed - b.bed AS bed_diff
         FROM p a JOIN p b ON b.x BETWEEN a.x - {REACH + 1} AND a.x + {REACH + 1} AND b.y BETWEEN a.y - {REACH + 1} AND a.y + {REACH + 1}
                          AND a.flight < b.flight)
SELECT DISTINCT ON (flight_a, flight_b) * FROM near WHERE distance_m <= {REACH}
ORDER BY flight_a, flight_b, distance_m, row_id_a, row_id_b
"""
