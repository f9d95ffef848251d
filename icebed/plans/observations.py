"""Jobs over the observation table: cleaning rules, derived speed, missing-value
profiles, exact samplers and splits, and feature scalers.

Repeated deliveries of a point (same row_id) count once everywhere.  The
*clean observation rows* are the distinct points whose seven measurements,
speed and label are all finite; most modelling jobs start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite, speed, speed_squared
from icebed.operators import cleaning, sampling, scaling
from icebed.plans import sqltext as sq
from icebed.sources.tables import surface_points

FEATURES = list(C.FEATURE_SETS["full"])
SEED = 42


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean observation rows: row_id, seven measurements, speed, label."""
    return cleaning.clean_observations(surface_points(spark, folder))


def keep_finite_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct points whose features and label are all finite numbers."""
    return clean_rows(spark, folder)


def drop_missing_any(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct points with no missing value in any column, used or not;
    infinite values count as present."""
    pts = surface_points(spark, folder).select(*C.OBSERVATION)
    return cleaning.distinct_rows(cleaning.drop_missing_any(pts))


def drop_missing_in_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct points whose eight features and label are present (not null or
    NaN); other columns are ignored and infinite values stay."""
    rows = cleaning.model_columns(cleaning.with_speed(surface_points(spark, folder)))
    return cleaning.distinct_rows(cleaning.drop_missing_in(rows, FEATURES + [C.LABEL]))


def velocity_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Surface speed sqrt(vx^2 + vy^2) of every distinct point."""
    pts = cleaning.distinct_rows(surface_points(spark, folder).select(C.ROW_ID, "surf_vx", "surf_vy"))
    return pts.select(C.ROW_ID, speed().alias(C.SPEED))


def velocity_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Squared surface speed vx^2 + vy^2 of every distinct point."""
    pts = cleaning.distinct_rows(surface_points(spark, folder).select(C.ROW_ID, "surf_vx", "surf_vy"))
    return pts.select(C.ROW_ID, speed_squared().alias(C.SPEED_SQUARED))


PROFILED = list(C.SURFACE) + [C.SPEED, C.TARGET]


def missing_lines(counts: DataFrame) -> DataFrame:
    return counts.withColumn("line", F.concat("feature", F.lit(" NaNs: "), F.col("n_missing").cast("string")))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null-or-NaN count of each measurement, the speed and the label, with the
    printed report line '<column> NaNs: <count>'."""
    pts = cleaning.with_speed(cleaning.distinct_rows(surface_points(spark, folder).select(C.ROW_ID, *C.SURFACE, C.TARGET)))
    return missing_lines(cleaning.missing_counts(pts, PROFILED))


def cleaning_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and dropped by each of the three cleaning rules, in one pass."""
    pts = cleaning.with_speed(cleaning.distinct_rows(surface_points(spark, folder).select(*C.OBSERVATION)))
    doubles = list(C.SURFACE) + [C.TARGET]
    anyc = F.lit(True)
    for c in C.OBSERVATION:
        anyc = anyc & (~(F.col(c).isNull() | F.isnan(c)) if c in doubles else F.col(c).isNotNull())
    used = FEATURES + [C.TARGET]
    present = F.lit(True)
    finite = F.lit(True)
    for c in used:
        present = present & ~(F.col(c).isNull() | F.isnan(c))
        finite = finite & is_finite(c)
    agg = pts.agg(
        F.count("*").alias("n_in"),
        F.count_if(anyc).alias("any_column"),
        F.count_if(present).alias("features_and_label"),
        F.count_if(finite).alias("finite"),
    )
    long = agg.selectExpr(
        "n_in",
        "stack(3, 'any_column', any_column, 'features_and_label', features_and_label, 'finite', finite) as (rule, n_kept)",
    )
    return long.select("rule", "n_in", "n_kept", (F.col("n_in") - F.col("n_kept")).alias("n_dropped"))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n distinct points with the smallest row_id, nothing cleaned.

    The ids are found in rounds, with no shuffle of the id column: a round
    takes the k smallest ids above the last one found (k = ids still
    wanted) as a bounded top-k, where every task keeps at most k ids.  The
    distinct ids among those k are the smallest ones left, and there is at
    least one, so repeated ids cost extra rounds (at most n) but never a
    wrong or missing id.  Only the chosen points are then read in full.
    """
    pts = surface_points(spark, folder).select(*C.OBSERVATION)
    ids = pts.select(C.ROW_ID).where(F.col(C.ROW_ID).isNotNull())
    first: list[int] = []
    while len(first) < n:
        rest = ids.where(F.col(C.ROW_ID) > first[-1]) if first else ids
        found = sorted({r[0] for r in rest.orderBy(C.ROW_ID).limit(n - len(first)).collect()})
        if not found:
            break
        first.extend(found)
    return cleaning.distinct_rows(pts.where(F.col(C.ROW_ID).isin(first))).orderBy(C.ROW_ID)


def head_fraction(spark: SparkSession, folder: str, fraction: float = 0.2) -> DataFrame:
    """The leading floor(fraction * n) clean rows by row_id."""
    return sampling.head_fraction(clean_rows(spark, folder).select(C.ROW_ID, C.LABEL), fraction)


def sample_fraction(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Exactly round(fraction * n) clean rows at random, repeatable for the seed."""
    return sampling.sample_fraction(clean_rows(spark, folder).select(C.ROW_ID, C.LABEL), fraction, seed)


def shuffle_subsample(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """floor(fraction * n) clean rows in a random order numbered by pos."""
    return sampling.shuffle_subsample(clean_rows(spark, folder).select(C.ROW_ID, C.LABEL), fraction, seed)


def sample_n_rows(spark: SparkSession, folder: str, count: int = 5000, seed: int = SEED) -> DataFrame:
    """Exactly ``count`` clean rows at random; fails on a smaller table."""
    rows = clean_rows(spark, folder).select(C.ROW_ID, "surf_x", "surf_y", C.LABEL)
    return sampling.sample_n(rows, count, seed)


def split_exact(spark: SparkSession, folder: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Clean rows labelled 'train' or 'test', exactly ceil(0.2 n) of them 'test'."""
    return sampling.split_exact(clean_rows(spark, folder).select(C.ROW_ID), test_fraction, seed)


def split_random(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Clean rows labelled 'train' or 'test' by an independent 80/20 draw per row."""
    return sampling.split_random(clean_rows(spark, folder).select(C.ROW_ID), (0.8, 0.2), seed=seed)


def fit_population_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of each feature over the clean rows."""
    return scaling.fit_scaler(clean_rows(spark, folder), FEATURES, ddof=0)


def fit_sample_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of each feature over the clean rows."""
    return scaling.fit_scaler(clean_rows(spark, folder), FEATURES, ddof=1)


def apply_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows with every feature standardized by population statistics."""
    rows = clean_rows(spark, folder)
    stats = scaling.collect_scaler(scaling.fit_scaler(rows, FEATURES, ddof=0))
    return scaling.apply_scaler(rows, stats)


def scale_train_test(spark: SparkSession, folder: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Split the clean rows, fit the scaler on the training rows only and apply
    it to both sets, so no test row informs the scaling."""
    split = sampling.split_exact(clean_rows(spark, folder), test_fraction, seed)
    stats = scaling.collect_scaler(scaling.fit_scaler(split.where("split = 'train'"), FEATURES, ddof=0))
    return scaling.apply_scaler(split.select(C.ROW_ID, "split", *FEATURES), stats)


def approx_label_quantiles(spark: SparkSession, folder: str,
                           probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """Approximate quantiles of the finite labels of distinct points, in one
    bounded-memory pass (rank error at most n / 10,000)."""
    pts = cleaning.distinct_rows(surface_points(spark, folder).select(C.ROW_ID, C.TARGET).where(is_finite(C.TARGET)))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    q = pts.agg(F.percentile_approx(C.TARGET, ps, 10_000).alias("q"))
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def flight_key(c: str = C.FLIGHT):
    """Flight code trimmed and upper-cased; case and blanks do not matter."""
    return F.upper(F.trim(F.col(c)))


def approx_distinct_points_by_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and an estimate of distinct points per flight.

    The estimate is a HyperLogLog++ sketch (relative error about 1%); sketches
    merge across tasks, so a flight holding a large share of all rows is
    handled by partial aggregation like any other.
    """
    pts = surface_points(spark, folder).select(flight_key().alias(C.FLIGHT), C.ROW_ID)
    return pts.groupBy(C.FLIGHT).agg(
        F.count("*").alias("n_stored"),
        F.approx_count_distinct(C.ROW_ID, 0.01).alias("n_distinct_approx"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating the exact
# results of the deterministic jobs above.

_DISTINCT_POINTS = "(SELECT DISTINCT ON (row_id) * FROM surface_points)"
_FINITE = " AND ".join(sq.finite(c) for c in FEATURES + ["label"])
CLEAN_ROWS_SQL = f"""
SELECT * FROM (
  SELECT row_id, surf_x, surf_y, surf_vx, surf_vy, surf_elv, surf_dhdt, surf_SMB,
         sqrt(surf_vx * surf_vx + surf_vy * surf_vy) AS velocity_magnitude,
         track_bed_target AS label
  FROM {_DISTINCT_POINTS}) t
WHERE {_FINITE}
"""

KEEP_FINITE_ROWS_SQL = CLEAN_ROWS_SQL

DROP_MISSING_ANY_SQL = f"""
SELECT * FROM {_DISTINCT_POINTS} t
WHERE {" AND ".join(sq.present(c) for c in list(C.SURFACE) + ["track_bed_target"])}
  AND flight IS NOT NULL AND measured_at IS NOT NULL
"""

DROP_MISSING_IN_FEATURES_SQL = f"""
SELECT * FROM (
  SELECT row_id, surf_x, surf_y, surf_vx, surf_vy, surf_elv, surf_dhdt, surf_SMB,
         sqrt(surf_vx * surf_vx + surf_vy * surf_vy) AS velocity_magnitude,
         track_bed_target AS label
  FROM {_DISTINCT_POINTS}) t
WHERE {" AND ".join(sq.present(c) for c in FEATURES + ["label"])}
"""

VELOCITY_MAGNITUDE_SQL = f"""
SELECT row_id, sqrt(surf_vx * surf_vx + surf_vy * surf_vy) AS velocity_magnitude FROM {_DISTINCT_POINTS} t
"""

VELOCITY_SQUARED_SQL = f"""
SELECT row_id, surf_vx * surf_vx + surf_vy * surf_vy AS speed_squared FROM {_DISTINCT_POINTS} t
"""

MISSING_VALUE_PROFILE_SQL = f"""
WITH p AS (SELECT *, sqrt(surf_vx * surf_vx + surf_vy * surf_vy) AS velocity_magnitude FROM {_DISTINCT_POINTS} t),
c AS (SELECT {", ".join(f"count(*) FILTER (WHERE {sq.missing(c)}) AS {c}" for c in PROFILED)} FROM p)
SELECT feature, n_missing, feature || ' NaNs: ' || CAST(n_missing AS VARCHAR) AS line
FROM (UNPIVOT c ON {", ".join(PROFILED)} INTO NAME feature VALUE n_missing)
"""

CLEANING_RULE_COUNTS_SQL = f"""
WITH n AS (SELECT count(*) AS n_in FROM {_DISTINCT_POINTS} t),
k AS (
  SELECT 'any_column' AS rule, (SELECT count(*) FROM ({DROP_MISSING_ANY_SQL})) AS n_kept
  UNION ALL SELECT 'features_and_label', (SELECT count(*) FROM ({DROP_MISSING_IN_FEATURES_SQL}))
  UNION ALL SELECT 'finite', (SELECT count(*) FROM ({CLEAN_ROWS_SQL})))
SELECT rule, n_in, n_kept, n_in - n_kept AS n_dropped FROM k, n
"""

PREVIEW_ROWS_SQL = f"SELECT * FROM {_DISTINCT_POINTS} t ORDER BY row_id LIMIT 5"

HEAD_FRACTION_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT row_id, label FROM c ORDER BY row_id LIMIT (SELECT CAST(floor(0.2 * count(*)) AS BIGINT) FROM c)
"""


_key_sql = sq.key


SAMPLE_FRACTION_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT row_id, label FROM c ORDER BY {_key_sql('sample')}, row_id
LIMIT (SELECT CAST(round(0.2 * count(*)) AS BIGINT) FROM c)
"""

SHUFFLE_SUBSAMPLE_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
r AS (SELECT row_id, label, row_number() OVER (ORDER BY {_key_sql('subsample')}, row_id) AS pos FROM c)
SELECT row_id, label, pos FROM r WHERE pos <= (SELECT floor(0.2 * count(*)) FROM c)
"""

SAMPLE_N_ROWS_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT row_id, surf_x, surf_y, label FROM c ORDER BY {_key_sql('sample')}, row_id LIMIT 5000
"""

SPLIT_EXACT_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
r AS (SELECT row_id, row_number() OVER (ORDER BY {_key_sql('split')}, row_id) AS k FROM c)
SELECT row_id, CASE WHEN k <= (SELECT ceil(0.2 * count(*)) FROM c) THEN 'test' ELSE 'train' END AS split FROM r
"""

SPLIT_RANDOM_SQL = f"""
SELECT row_id,
       CASE WHEN {_key_sql('random_split')} / {float(1 << 60)} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_ROWS_SQL}) c
"""


def _scaler_sql(std: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i + 1} AS pos, avg({c}) AS mean, {std}({c}) AS std FROM c"
        for i, c in enumerate(FEATURES)
    )
    return f"WITH c AS ({CLEAN_ROWS_SQL}) {parts}"


FIT_POPULATION_SCALER_SQL = _scaler_sql("stddev_pop")
FIT_SAMPLE_SCALER_SQL = _scaler_sql("stddev_samp")


def _scaled(c: str, stats: str) -> str:
    return (f"CASE WHEN {stats}.s_{c} = 0 OR {stats}.s_{c} IS NULL THEN 0.0 "
            f"ELSE ({c} - {stats}.m_{c}) / {stats}.s_{c} END AS {c}")


_STATS_COLS = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)

APPLY_SCALER_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}), s AS (SELECT {_STATS_COLS} FROM c)
SELECT row_id, {", ".join(_scaled(c, "s") for c in FEATURES)}, label FROM c, s
"""

SCALE_TRAIN_TEST_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
sp AS ({SPLIT_EXACT_SQL}),
j AS (SELECT c.*, sp.split FROM c JOIN sp USING (row_id)),
s AS (SELECT {_STATS_COLS} FROM j WHERE split = 'train')
SELECT row_id, split, {", ".join(_scaled(c, "s") for c in FEATURES)} FROM j, s
"""
