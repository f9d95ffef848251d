"""Named arrays stored as runs of cells, and the positional pairing of grids
with the track matrix.

An array is held in the slab table ``(name, i, j0, vals)``: one row per run of
consecutive cells (i, j0) .. (i, j0 + size(vals) - 1).  Shapes are not stored;
they follow from the runs.  Operators work on runs as long as possible and
explode to cells last, so shuffles carry arrays of cells rather than one row
per cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from icebed import columns as C

RUN_KEY = ["name", "i", "j0"]
# Columns of an array row that one overlap sweep covers.
SWEEP_COLUMNS = 100_000


def distinct_runs(slabs: DataFrame) -> DataFrame:
    """Collapse runs delivered twice: rows equal in name, i and j0 are exact
    copies, so a whole-row hash ``distinct`` keeps one of each."""
    return slabs.select("name", "i", "j0", "vals").distinct()


def array_shapes(slabs: DataFrame) -> DataFrame:
    """(name, ndim, n_rows, n_cols, n_cells, n_runs) of every stored array."""
    # Runs equal in name, i and j0 are copies, so their sizes say enough and no cell is shuffled.
    runs = slabs.select("name", "i", "j0", F.size("vals").alias("size")).distinct()
    agg = runs.groupBy("name").agg(
        (F.max("i") + 1).alias("n_rows"),
        F.max(F.col("j0") + F.col("size")).cast("bigint").alias("n_cols"),
        F.count("*").alias("n_runs"),
    )
    return agg.select(
        "name",
        F.lit(2).cast("int").alias("ndim"),
        "n_rows",
        "n_cols",
        (F.col("n_rows") * F.col("n_cols")).alias("n_cells"),
        "n_runs",
    )


@dataclass(frozen=True)
class Shape:
    ndim: int
    n_rows: int
    n_cols: int

    @property
    def n_cells(self) -> int:
        return self.n_rows * self.n_cols


def collect_shapes(shapes: DataFrame) -> dict[str, Shape]:
    """Shapes on the driver: one small row per array name."""
    return {r["name"]: Shape(r["ndim"], r["n_rows"], r["n_cols"]) for r in shapes.collect()}


TRACK_REASONS = ("missing", "not 2-D", "fewer than 2 columns", "row out of range")


def track_check(shape: Shape | None, row: int) -> str | None:
    """The first failed condition for taking ``row`` of the track, or None."""
    if shape is None:
        return "missing"
    if shape.ndim != 2:
        return "not 2-D"
    if shape.n_cols < 2:
        return "fewer than 2 columns"
    if not 0 <= row < shape.n_rows:
        return "row out of range"
    return None


class TrackShapeError(ValueError):
    """The track matrix cannot supply the requested label row."""


def validate_track(spark: SparkSession, shapes: dict[str, Shape], rows=(1, 2), name: str = C.TRACK) -> DataFrame:
    """(row, ok, reason, n_rows, n_cols) for each requested label row."""
    shape = shapes.get(name)
    data = []
    for row in rows:
        reason = track_check(shape, row)
        data.append(
            (row, reason is None, reason, shape.n_rows if shape else None, shape.n_cols if shape else None)
        )
    return spark.createDataFrame(data, "row int, ok boolean, reason string, n_rows bigint, n_cols bigint")


def require_track(shapes: dict[str, Shape], row: int, name: str = C.TRACK) -> None:
    """Stop a job before any grid is read when the track lacks the label row."""
    reason = track_check(shapes.get(name), row)
    if reason is not None:
        raise TrackShapeError(f"track matrix '{name}' cannot supply row {row}: {reason}")


def common_length(shapes: dict[str, Shape], rule: str, grids=C.GRIDS, track: str = C.TRACK) -> tuple[int, int, int]:
    """(grid_len, track_len, n) under a length rule.

    'flat' measures a grid by its cell count; 'first_dim' by its row count,
    although the grids are flattened afterwards.  n is the smaller of the least
    grid length and the track's column count.
    """
    if rule == "flat":
        grid_len = min(shapes[g].n_cells for g in grids)
    elif rule == "first_dim":
        grid_len = min(shapes[g].n_rows for g in grids)
    else:
        raise ValueError(f"unknown length rule {rule!r}")
    track_len = shapes[track].n_cols
    return grid_len, track_len, min(grid_len, track_len)


def _n_cols_column(shapes: dict[str, Shape], names) -> F.Column:
    expr = None
    for nm in names:
        expr = (F.when(F.col("name") == nm, F.lit(shapes[nm].n_cols)) if expr is None
                else expr.when(F.col("name") == nm, F.lit(shapes[nm].n_cols)))
    return expr.cast("bigint")


def flatten(slabs: DataFrame, shapes: dict[str, Shape], names=C.GRIDS, limit: int | None = None) -> DataFrame:
    """(name, row_id, value) with row_id = i * n_cols + j in row-major order.

    ``limit`` keeps positions below it; whole runs past the limit are dropped
    before they are exploded.
    """
    runs = distinct_runs(slabs.where(F.col("name").isin(list(names))))
    runs = runs.withColumn("_c", _n_cols_column(shapes, names))
    start = F.col("i") * F.col("_c") + F.col("j0")
    if limit is not None:
        runs = runs.where(start < limit)
    cells = runs.select("name", start.alias("_s"), F.posexplode("vals").alias("_p", "value"))
    out = cells.select("name", (F.col("_s") + F.col("_p")).alias(C.ROW_ID), "value")
    return out.where(F.col(C.ROW_ID) < limit) if limit is not None else out


def track_row(slabs: DataFrame, row: int, name: str = C.TRACK, limit: int | None = None) -> DataFrame:
    """(row_id, value): row ``row`` of the track matrix, row_id = column index."""
    runs = distinct_runs(slabs.where((F.col("name") == name) & (F.col("i") == row)))
    if limit is not None:
        runs = runs.where(F.col("j0") < limit)
    cells = runs.select("j0", F.posexplode("vals").alias("_p", "value"))
    out = cells.select((F.col("j0") + F.col("_p")).alias(C.ROW_ID), "value")
    return out.where(F.col(C.ROW_ID) < limit) if limit is not None else out


def zip_grids(slabs: DataFrame, shapes: dict[str, Shape], names=C.GRIDS, limit: int | None = None) -> DataFrame:
    """(row_id, one column per grid) for positions present in every grid.

    When the grids share a column count, runs that start at the same cell and
    have the same length in every grid are zipped whole: the shuffle groups at
    most one run per grid by (i, j0) and explodes afterwards.  Runs that do not
    line up fall back to a cell-level pivot on row_id, so the result is exact
    for any run layout.
    """
    names = list(names)
    same_cols = len({shapes[n].n_cols for n in names}) == 1
    runs = distinct_runs(slabs.where(F.col("name").isin(names)))
    if limit is not None:
        runs = runs.withColumn("_c", _n_cols_column(shapes, names)).where(
            F.col("i") * F.col("_c") + F.col("j0") < limit).drop("_c")
    if not same_cols:
        return _zip_cells(flatten(slabs, shapes, names, limit), names)

    width = shapes[names[0]].n_cols
    piv = runs.groupBy("i", "j0").pivot("name", names).agg(F.first("vals"))
    sizes = [F.size(F.col(n)) for n in names]
    aligned_pred = F.lit(True)
    for n, s in zip(names, sizes):
        aligned_pred = aligned_pred & F.col(n).isNotNull() & (s == sizes[0])
    piv = piv.withColumn("_aligned", aligned_pred)

    aligned = piv.where("_aligned").select(
        "i", "j0", F.posexplode(F.arrays_zip(*[F.col(n).alias(n) for n in names])).alias("_p", "_z")
    )
    rid = F.col("i") * F.lit(width) + F.col("j0") + F.col("_p")
    zipped = aligned.select(rid.alias(C.ROW_ID), *[F.col(f"_z.{n}").alias(n) for n in names])

    loose = piv.where(~F.col("_aligned")).select(
        "i", "j0", F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("vals")) for n in names])).alias("_r")
    ).select("i", "j0", "_r.name", "_r.vals").where(F.col("vals").isNotNull())
    loose_cells = loose.select(
        "name", (F.col("i") * F.lit(width) + F.col("j0")).alias("_s"), F.posexplode("vals").alias("_p", "value")
    ).select("name", (F.col("_s") + F.col("_p")).alias(C.ROW_ID), "value")
    out = zipped.unionByName(_zip_cells(loose_cells, names))
    return out.where(F.col(C.ROW_ID) < limit) if limit is not None else out


def _zip_cells(cells: DataFrame, names) -> DataFrame:
    piv = cells.groupBy(C.ROW_ID).pivot("name", list(names)).agg(F.first("value"))
    present = F.lit(True)
    for n in names:
        present = present & F.col(n).isNotNull()
    return piv.where(present)


def align_labels(slabs: DataFrame, shapes: dict[str, Shape], rule: str = "flat", row: int = 2,
                 grids=C.GRIDS, track: str = C.TRACK) -> DataFrame:
    """Grid cells paired with track points by position, cut to the common length.

    Position k of the flattened grids meets column k of the track's label row;
    map locations are not compared.  Nothing is cleaned.
    """
    require_track(shapes, row, track)
    _, _, n = common_length(shapes, rule, grids, track)
    feats = zip_grids(slabs, shapes, grids, limit=n)
    labels = track_row(slabs, row, track, limit=n).withColumnRenamed("value", C.LABEL)
    return feats.join(labels, C.ROW_ID).select(C.ROW_ID, *grids, C.LABEL)


def missing_profile(slabs: DataFrame) -> DataFrame:
    """Per array: cells, NaN cells, +/- infinite cells and the finite range.

    Cells are counted with higher-order functions on each run, so nothing is
    exploded and the aggregation sees one row per run.
    """
    runs = distinct_runs(slabs)
    inf = float("inf")
    finite = F.filter("vals", lambda x: F.abs(x) < F.lit(inf))
    per_run = runs.select(
        "name",
        F.size("vals").alias("c"),
        F.size(F.filter("vals", lambda x: F.isnan(x))).alias("nan"),
        F.size(F.filter("vals", lambda x: x == F.lit(inf))).alias("pinf"),
        F.size(F.filter("vals", lambda x: x == F.lit(-inf))).alias("ninf"),
        F.array_min(finite).alias("lo"),
        F.array_max(finite).alias("hi"),
    )
    return per_run.groupBy("name").agg(
        F.sum("c").cast("bigint").alias("n_cells"),
        F.sum("nan").cast("bigint").alias("n_nan"),
        F.sum("pinf").cast("bigint").alias("n_pos_inf"),
        F.sum("ninf").cast("bigint").alias("n_neg_inf"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
    )


def integrity(slabs: DataFrame) -> DataFrame:
    """Per array: stored runs, exact repeats, cells in distinct runs, expected
    cells, cells covered by more than one distinct run, and whether the distinct
    runs tile the array's rectangle exactly once.

    Overlaps are found with a sweep over run start and end events, not by
    exploding cells.  Runs are cut at fixed columns first, so a sweep covers one
    block of one array row, however long the row is.  Cells are hashed before
    anything is shuffled.
    """
    stored = slabs.groupBy("name").agg(F.count("*").alias("n_stored"))
    runs = slabs.select("name", "i", "j0", F.size("vals").cast("bigint").alias("size"), F.xxhash64("vals").alias("hash")).distinct()
    end = F.col("j0") + F.col("size")
    per_name = runs.groupBy("name").agg(
        F.count("*").alias("n_distinct"),
        F.sum("size").alias("n_cells"),
        (F.max("i") + 1).alias("_rows"),
        F.max(end).alias("_cols"),
    )
    first, last = F.expr(f"j0 div {SWEEP_COLUMNS}"), F.expr(f"(j0 + size - 1) div {SWEEP_COLUMNS}")
    cut = runs.where("size > 0").select("name", "i", "j0", end.alias("end"), F.explode(F.sequence(first, last)).alias("block"))
    events = cut.select(
        "name", "i", "block",
        F.explode(F.array(
            F.struct(F.greatest("j0", F.col("block") * SWEEP_COLUMNS).alias("pos"), F.lit(1).alias("d")),
            F.struct(F.least("end", (F.col("block") + 1) * SWEEP_COLUMNS).alias("pos"), F.lit(-1).alias("d")),
        )).alias("e"),
    ).groupBy("name", "i", "block", F.col("e.pos").alias("pos")).agg(F.sum("e.d").alias("d"))
    w = Window.partitionBy("name", "i", "block").orderBy("pos")
    cover = events.withColumn("cover", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next", F.lead("pos").over(w))
    shared = cover.where((F.col("cover") >= 2) & F.col("next").isNotNull()).groupBy("name").agg(
        F.sum(F.col("next") - F.col("pos")).alias("n_shared"))
    out = stored.join(per_name, "name").join(shared, "name", "left").select(
        "name",
        "n_stored",
        (F.col("n_stored") - F.col("n_distinct")).alias("n_repeats"),
        "n_cells",
        (F.col("_rows") * F.col("_cols")).alias("n_expected"),
        F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared"),
    )
    return out.withColumn("ok", (F.col("n_shared") == 0) & (F.col("n_cells") == F.col("n_expected")))


def cells_to_slabs(cells: DataFrame, name: str, n_cols: int, run_cells: int = 400) -> DataFrame:
    """Pack (row_id, value) cells of a grid with ``n_cols`` columns into the slab
    layout, runs of at most ``run_cells`` cells; a missing value becomes NaN.

    Each group holds one run, so no group grows beyond ``run_cells`` cells.
    """
    i = F.expr(f"row_id div {int(n_cols)}")
    j = F.expr(f"row_id % {int(n_cols)}")
    keyed = cells.select(i.alias("i"), j.alias("j"), F.coalesce("value", F.lit(float("nan"))).alias("v"))
    runs = keyed.groupBy("i", F.expr(f"(j div {int(run_cells)}) * {int(run_cells)}").alias("j0")).agg(
        F.array_sort(F.collect_list(F.struct("j", "v"))).alias("cells"))
    return runs.select(F.lit(name).alias("name"), "i", F.col("j0").cast("bigint").alias("j0"),
                       F.transform("cells", lambda c: c["v"]).alias("vals"))
