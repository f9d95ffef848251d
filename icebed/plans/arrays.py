"""Jobs over the named arrays: shapes, checks, flattening and the positional
pairing of the seven surface grids with the track matrix.

Training tables pair grid cell k (row-major) with track point k without
comparing map locations.  Two length rules exist: 'flat' cuts to the least
cell count, 'first_dim' to the least grid row count (a much shorter prefix).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite, speed
from icebed.operators import arrays as A
from icebed.operators.approaches import nearest_points
from icebed.operators.cleaning import distinct_rows, keep_finite
from icebed.operators.joins import join_split
from icebed.operators.locations import nearest_cell
from icebed.plans import sqltext as sq
from icebed.sources.tables import array_slabs, surface_points
from icebed.workspace import job_folder

FEATURES = list(C.FEATURE_SETS["full"])


def shapes_of(spark: SparkSession, folder: str) -> dict[str, A.Shape]:
    return A.collect_shapes(A.array_shapes(array_slabs(spark, folder)))


def array_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of every named array held in the slab table."""
    return A.array_shapes(array_slabs(spark, folder))


def validate_track(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the track matrix can supply label rows 1 and 2, and why not."""
    track = array_slabs(spark, folder).where(F.col("name") == C.TRACK)
    return A.validate_track(spark, A.collect_shapes(A.array_shapes(track)), rows=(1, 2))


def common_length(spark: SparkSession, folder: str) -> DataFrame:
    """Common length of grids and track under the 'flat' and 'first_dim' rules."""
    shapes = shapes_of(spark, folder)
    rows = [(rule, *A.common_length(shapes, rule)) for rule in ("flat", "first_dim")]
    return spark.createDataFrame(rows, "rule string, grid_len bigint, track_len bigint, n bigint")


def flatten_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the seven surface grids as (name, row_id, value), row-major."""
    slabs = array_slabs(spark, folder)
    return A.flatten(slabs, shapes_of(spark, folder), C.GRIDS)


def track_row_values(spark: SparkSession, folder: str, row: int = 2) -> DataFrame:
    """One row of the track matrix as (row_id = column, value)."""
    slabs = array_slabs(spark, folder)
    A.require_track(shapes_of(spark, folder), row)
    return A.track_row(slabs, row)


def zip_grids(spark: SparkSession, folder: str) -> DataFrame:
    """The seven flattened grids side by side, one row per cell position."""
    slabs = array_slabs(spark, folder)
    return A.zip_grids(slabs, shapes_of(spark, folder), C.GRIDS).select(C.ROW_ID, *C.GRIDS)


def align_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Grid positions paired with track row 2 by position, flat length; uncleaned."""
    slabs = array_slabs(spark, folder)
    return A.align_labels(slabs, shapes_of(spark, folder), rule="flat", row=2)


def align_labels_first_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Grid positions paired with track row 1, cut to the first-dimension length."""
    slabs = array_slabs(spark, folder)
    return A.align_labels(slabs, shapes_of(spark, folder), rule="first_dim", row=1)


def array_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NaN and infinite cell counts and the finite range of every array."""
    return A.missing_profile(array_slabs(spark, folder))


def slab_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated runs and exact tiling of every array's rectangle."""
    return A.integrity(array_slabs(spark, folder))


class SlabIntegrityError(ValueError):
    """The slab table does not tile its arrays exactly once."""


def require_integrity(slabs: DataFrame, names) -> None:
    """Stop before a training table is built from arrays that are missing or not whole."""
    found = {r["name"]: r["ok"] for r in A.integrity(slabs.where(F.col("name").isin(list(names)))).collect()}
    missing = [n for n in names if n not in found]
    if missing:
        raise SlabIntegrityError("arrays are missing: " + ", ".join(missing))
    bad = sorted(n for n, ok in found.items() if not ok)
    if bad:
        raise SlabIntegrityError("arrays do not tile their rectangles: " + ", ".join(bad))


def require_arrays(slabs: DataFrame, row: int) -> None:
    """Stop unless the track can supply label ``row``, checked before any grid is read,
    and all arrays of a training table are whole."""
    A.require_track(A.collect_shapes(A.array_shapes(slabs.where(F.col("name") == C.TRACK))), row)
    require_integrity(slabs, [*C.GRIDS, C.TRACK])


def clean_table(slabs: DataFrame, shapes: dict[str, A.Shape], rule: str = "flat", row: int = 2, features=tuple(FEATURES)) -> DataFrame:
    """Clean labelled table from whole arrays: positional pairing, derived speed, and
    only positions whose features and label are all finite."""
    paired = A.align_labels(slabs, shapes, rule=rule, row=row).withColumn(C.SPEED, speed())
    return keep_finite(paired, list(features) + [C.LABEL]).select(C.ROW_ID, *FEATURES, C.LABEL)


def training_table(slabs: DataFrame, shapes: dict[str, A.Shape] | None = None, rule: str = "flat", row: int = 2,
                   features=tuple(FEATURES)) -> DataFrame:
    """:func:`clean_table` of stored slabs, which are checked first."""
    require_arrays(slabs, row)
    return clean_table(slabs, shapes or A.collect_shapes(A.array_shapes(slabs)), rule, row, features)


def training_table_from_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """The clean array training table (flat rule, label row 2), validated first
    and written to the job folder; returns the written table."""
    slabs = array_slabs(spark, folder)
    out = f"{job_folder(spark, 'training_table_from_arrays', folder)}/table"
    training_table(slabs, rule="flat", row=2).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# How far a grid cell may lie from a point that takes its values, in metres.
CELL_DISTANCE = 1000.0


def grid_places(slabs: DataFrame, shapes: dict[str, A.Shape]) -> DataFrame:
    """(cell, x, y): flat position and map coordinates of every grid cell."""
    return A.zip_grids(slabs, shapes, ["surf_x", "surf_y"]).select(
        F.col(C.ROW_ID).alias("cell"), F.col("surf_x").alias("x"), F.col("surf_y").alias("y"))


def track_points(slabs: DataFrame, shapes: dict[str, A.Shape]) -> DataFrame:
    """(row_id, x, y, label): the columns of the track matrix, its rows zipped run by run."""
    names = {0: "x", 1: "y", 2: C.LABEL}
    name = F.coalesce(*(F.when(F.col("i") == i, n) for i, n in names.items()))
    rows = slabs.where((F.col("name") == C.TRACK) & (F.col("i") < 3)).select(name.alias("name"), F.lit(0).cast("bigint").alias("i"), "j0", "vals")
    return A.zip_grids(rows, dict.fromkeys(names.values(), A.Shape(2, 1, shapes[C.TRACK].n_cols)), names.values())


def located_table(slabs: DataFrame) -> DataFrame:
    """Clean labelled table by map location: every radar pick with the surface values of the
    grid cell it lies in, where all of them and the pick are finite."""
    require_arrays(slabs, 2)
    shapes = A.collect_shapes(A.array_shapes(slabs))
    picks = track_points(slabs, shapes).where(is_finite(C.LABEL))
    placed = nearest_cell(picks, grid_places(slabs, shapes), CELL_DISTANCE).where("cell IS NOT NULL").drop("x", "y")
    surface = keep_finite(A.zip_grids(slabs, shapes, C.GRIDS).withColumn(C.SPEED, speed()), FEATURES)
    values = surface.withColumnRenamed(C.ROW_ID, "cell").checkpoint()
    return join_split(placed, values, "cell").where(F.col(C.SPEED).isNotNull()).select(C.ROW_ID, "cell", "distance_m", *FEATURES, C.LABEL)


def training_table_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """The training table of :func:`located_table`, written to the job folder; returns the written table."""
    out = f"{job_folder(spark, 'training_table_by_location', folder)}/table"
    located_table(array_slabs(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


COMPARED = {"diff_vx": "surf_vx", "diff_vy": "surf_vy", "diff_elv": "surf_elv", "diff_dhdt": "surf_dhdt", "diff_SMB": "surf_SMB"}


def compare_with_grid(points: DataFrame, slabs: DataFrame) -> DataFrame:
    """Every distinct observation with the grid cell it lies in and its surface values minus the
    cell's; a difference is null unless both values are finite."""
    require_integrity(slabs, C.GRIDS)
    shapes = A.collect_shapes(A.array_shapes(slabs))
    rows = distinct_rows(points.select(C.ROW_ID, "surf_x", "surf_y", *COMPARED.values()))
    placed = nearest_cell(rows, grid_places(slabs, shapes), CELL_DISTANCE, "surf_x", "surf_y")
    grid = A.zip_grids(slabs, shapes, list(COMPARED.values()))
    values = grid.select(F.col(C.ROW_ID).alias("cell"), *(F.col(c).alias(n) for n, c in COMPARED.items())).checkpoint()
    both = join_split(placed, values, "cell")
    return both.select(C.ROW_ID, "cell", "distance_m", *(
        F.when(is_finite(c) & is_finite(n), F.col(c) - F.col(n)).alias(n) for n, c in COMPARED.items()))


def check_points_against_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Observations compared with the surface grids at their place."""
    return compare_with_grid(surface_points(spark, folder), array_slabs(spark, folder))


def support_of_cells(points: DataFrame, slabs: DataFrame) -> DataFrame:
    """(row_id, surf_x, surf_y, pick_id, distance_m, bed): every grid cell with a finite place and its nearest radar
    pick, however far away; the last three are null when there is no pick at all."""
    require_integrity(slabs, ["surf_x", "surf_y"])
    cells = grid_places(slabs, A.collect_shapes(A.array_shapes(slabs))).where(is_finite("x") & is_finite("y"))
    picks = points.where(is_finite("surf_x") & is_finite("surf_y") & is_finite(C.TARGET))
    pick = F.struct(C.ROW_ID, F.col(C.TARGET).alias("bed")).alias("id")
    near = nearest_points(cells, picks.select(pick, F.col("surf_x").alias("x"), F.col("surf_y").alias("y")))
    return near.select(F.col("cell").alias(C.ROW_ID), F.col("x").alias("surf_x"), F.col("y").alias("surf_y"),
                       F.col("id.row_id").alias("pick_id"), "distance_m", F.col("id.bed").alias("bed"))


def nearest_pick_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Where a predicted bed map rests on data: the nearest pick of every grid cell."""
    return support_of_cells(surface_points(spark, folder), array_slabs(spark, folder))


# Reference SQL (DuckDB) for the deterministic jobs above.

_RUNS = "(SELECT DISTINCT ON (name, i, j0) * FROM array_slabs)"
_SHAPES = f"""
SELECT name, 2 AS ndim, max(i) + 1 AS n_rows, max(j0 + len(vals)) AS n_cols,
       (max(i) + 1) * max(j0 + len(vals)) AS n_cells, count(*) AS n_runs
FROM {_RUNS} r GROUP BY name"""

ARRAY_SHAPES_SQL = _SHAPES

_GRID_LIST = ", ".join(f"'{g}'" for g in C.GRIDS)

COMMON_LENGTH_SQL = f"""
WITH s AS ({_SHAPES}),
g AS (SELECT min(n_cells) AS flat, min(n_rows) AS first_dim FROM s WHERE name IN ({_GRID_LIST})),
t AS (SELECT n_cols AS track_len FROM s WHERE name = 'track_bed')
SELECT 'flat' AS rule, flat AS grid_len, track_len, least(flat, track_len) AS n FROM g, t
UNION ALL SELECT 'first_dim', first_dim, track_len, least(first_dim, track_len) FROM g, t
"""

VALIDATE_TRACK_SQL = f"""
WITH s AS (SELECT * FROM ({_SHAPES}) WHERE name = 'track_bed'),
r AS (SELECT * FROM (VALUES (1), (2)) v(row))
SELECT r.row,
       s.name IS NOT NULL AND s.n_cols >= 2 AND s.n_rows > r.row AS ok,
       CASE WHEN s.name IS NULL THEN 'missing' WHEN s.n_cols < 2 THEN 'fewer than 2 columns'
            WHEN s.n_rows <= r.row THEN 'row out of range' END AS reason,
       s.n_rows, s.n_cols
FROM r LEFT JOIN s ON true
"""

_CELLS = f"""
SELECT r.name, r.i * s.n_cols + r.j0 + p AS row_id, v AS value
FROM (SELECT name, i, j0, unnest(vals) AS v, unnest(range(len(vals))) AS p FROM {_RUNS} x) r
JOIN ({_SHAPES}) s USING (name)"""

FLATTEN_GRIDS_SQL = f"SELECT * FROM ({_CELLS}) c WHERE name IN ({_GRID_LIST})"


TRACK_ROW_VALUES_SQL = f"""
SELECT r.j0 + p AS row_id, v AS value
FROM (SELECT j0, unnest(vals) AS v, unnest(range(len(vals))) AS p FROM {_RUNS} x WHERE name = 'track_bed' AND i = 2) r
"""

_ZIP = f"""
SELECT row_id, {", ".join(f"first(value) FILTER (WHERE name = '{g}') AS {g}" for g in C.GRIDS)}
FROM ({FLATTEN_GRIDS_SQL}) f GROUP BY row_id
HAVING {" AND ".join(f"count(*) FILTER (WHERE name = '{g}') > 0" for g in C.GRIDS)}"""

ZIP_GRIDS_SQL = _ZIP


def _align_sql(rule: str, row: int) -> str:
    return f"""
WITH n AS (SELECT n FROM ({COMMON_LENGTH_SQL}) WHERE rule = '{rule}'),
t AS (SELECT r.j0 + p AS row_id, v AS label
      FROM (SELECT j0, unnest(vals) AS v, unnest(range(len(vals))) AS p FROM {_RUNS} x
            WHERE name = 'track_bed' AND i = {row}) r)
SELECT z.row_id, {", ".join(f"z.{g}" for g in C.GRIDS)}, t.label
FROM ({_ZIP}) z JOIN t USING (row_id) WHERE z.row_id < (SELECT n FROM n)
"""


ALIGN_LABELS_SQL = _align_sql("flat", 2)
ALIGN_LABELS_FIRST_DIM_SQL = _align_sql("first_dim", 1)

TRAINING_TABLE_FROM_ARRAYS_SQL = f"""
WITH a AS ({ALIGN_LABELS_SQL}),
b AS (SELECT row_id, {", ".join(C.GRIDS)}, sqrt(surf_vx * surf_vx + surf_vy * surf_vy) AS velocity_magnitude, label FROM a)
SELECT * FROM b WHERE {" AND ".join(sq.finite(c) for c in FEATURES + ["label"])}
"""

ARRAY_MISSING_PROFILE_SQL = f"""
WITH c AS (SELECT name, unnest(vals) AS v FROM {_RUNS} r),
d AS (SELECT name, v, lower(CAST(v AS VARCHAR)) AS t FROM c)
SELECT name, count(*) AS n_cells,
       count(*) FILTER (WHERE t LIKE '%nan') AS n_nan,
       count(*) FILTER (WHERE t IN ('inf', 'infinity')) AS n_pos_inf,
       count(*) FILTER (WHERE t IN ('-inf', '-infinity')) AS n_neg_inf,
       min(v) FILTER (WHERE {sq.finite('v')}) AS min_value,
       max(v) FILTER (WHERE {sq.finite('v')}) AS max_value
FROM d GROUP BY name
"""

SLAB_INTEGRITY_CHECK_SQL = f"""
WITH st AS (SELECT name, count(*) AS n_stored FROM array_slabs GROUP BY name),
d AS (SELECT DISTINCT name, i, j0, vals FROM array_slabs),
dc AS (SELECT name, count(*) AS n_distinct, sum(len(vals)) AS n_cells,
              (max(i) + 1) * max(j0 + len(vals)) AS n_expected FROM d GROUP BY name),
cells AS (SELECT name, i, j0 + unnest(range(len(vals))) AS j FROM d),
sh AS (SELECT name, count(*) AS n_shared FROM (SELECT name, i, j FROM cells GROUP BY ALL HAVING count(*) > 1) GROUP BY name)
SELECT st.name, n_stored, n_stored - n_distinct AS n_repeats, n_cells, n_expected,
       coalesce(n_shared, 0) AS n_shared, coalesce(n_shared, 0) = 0 AND n_cells = n_expected AS ok
FROM st JOIN dc USING (name) LEFT JOIN sh USING (name)
"""

_TRACK = f"""
SELECT row_id, max(v) FILTER (WHERE i = 0) AS x, max(v) FILTER (WHERE i = 1) AS y, max(v) FILTER (WHERE i = 2) AS label
FROM (SELECT i, j0 + unnest(range(len(vals))) AS row_id, unnest(vals) AS v FROM {_RUNS} r WHERE name = 'track_bed') GROUP BY row_id"""


def _nearest_sql(points: str) -> str:
    """(row_id, cell, distance_m) of the nearest cell of grid ``g`` to each of ``points`` (row_id, x, y)."""
    return f"""
SELECT row_id, first(cell ORDER BY d, cell) AS cell, min(d) AS distance_m
FROM (SELECT p.row_id, g.row_id AS cell, sqrt((g.surf_x - p.x) * (g.surf_x - p.x) + (g.surf_y - p.y) * (g.surf_y - p.y)) AS d
      FROM (SELECT * FROM {points} WHERE {sq.finite("x")} AND {sq.finite("y")}) p
      JOIN (SELECT * FROM g WHERE {sq.finite("surf_x")} AND {sq.finite("surf_y")}) g
        ON g.surf_x BETWEEN p.x - 1001 AND p.x + 1001 AND g.surf_y BETWEEN p.y - 1001 AND p.y + 1001)
WHERE d <= 1000 GROUP BY row_id"""


TRAINING_TABLE_BY_LOCATION_SQL = f"""
WITH g AS ({_ZIP}), t AS ({_TRACK}), n AS ({_nearest_sql("t")}),
r AS (SELECT n.*, {", ".join(f"g.{c}" for c in C.GRIDS)}, sqrt(surf_vx * surf_vx + surf_vy * surf_vy) AS velocity_magnitude, t.label
      FROM n JOIN g ON g.row_id = n.cell JOIN t ON t.row_id = n.row_id)
SELECT * FROM r WHERE {" AND ".join(sq.finite(c) for c in FEATURES + ["label"])}
"""

CHECK_POINTS_AGAINST_GRID_SQL = f"""
WITH g AS ({_ZIP}), p AS (SELECT DISTINCT ON (row_id) *, surf_x AS x, surf_y AS y FROM surface_points), n AS ({_nearest_sql("p")})
SELECT p.row_id, n.cell, n.distance_m,
       {", ".join(f"CASE WHEN {sq.finite('p.' + c)} AND {sq.finite('g.' + c)} THEN p.{c} - g.{c} END AS {d}" for d, c in COMPARED.items())}
FROM p LEFT JOIN n USING (row_id) LEFT JOIN g ON g.row_id = n.cell
"""

NEAREST_PICK_BY_CELL_SQL = f"""
WITH g AS ({_ZIP}),
p AS (SELECT DISTINCT row_id, surf_x AS x, surf_y AS y, track_bed_target AS bed FROM surface_points
      WHERE {" AND ".join(sq.finite(c) for c in ("surf_x", "surf_y", C.TARGET))})
SELECT row_id, surf_x, surf_y, near.id AS pick_id, near.d AS distance_m, near.bed AS bed
FROM (SELECT g.row_id, g.surf_x, g.surf_y, min({{'d': sqrt((g.surf_x - p.x) * (g.surf_x - p.x) + (g.surf_y - p.y) * (g.surf_y - p.y)),
                                                'id': p.row_id, 'bed': p.bed}}) AS near
      FROM g LEFT JOIN p ON true WHERE {sq.finite("g.surf_x")} AND {sq.finite("g.surf_y")} GROUP BY ALL)
"""
