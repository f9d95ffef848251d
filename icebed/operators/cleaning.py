"""Derived speed columns, repeated-row collapse and the three cleaning rules.

Three cleaning rules are in use, and each keeps a different set of rows, so
all three are offered:

* :func:`drop_missing_any` drops a row missing a value in any column;
* :func:`drop_missing_in` looks only at the given columns;
* :func:`keep_finite` also drops infinite values.

Filters are plain column predicates, so Catalyst pushes the null checks into the
Parquet scan and reads only the columns a rule needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from icebed import columns as C
from icebed.functions import is_finite, is_missing, speed, speed_squared


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of a point.

    Rows that share a row_id are exact copies, so a whole-row ``distinct``
    gives one row per row_id.  It runs as a hash aggregation with map-side
    partial dedup: a point delivered many times reaches the shuffle at most
    once per map task, and no sort is needed (keeping one row per key with
    ``first`` would force a sort-based aggregate for the text and timestamp
    columns).
    """
    return df.distinct()


def with_speed(df: DataFrame, name: str = C.SPEED) -> DataFrame:
    """Add sqrt(vx^2 + vy^2) as ``name``."""
    return df.withColumn(name, speed())


def with_speed_squared(df: DataFrame, name: str = C.SPEED) -> DataFrame:
    """Add vx^2 + vy^2; one training workflow stores it under the speed's name."""
    return df.withColumn(name, speed_squared())


def _double_cols(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}


def drop_missing_any(df: DataFrame) -> DataFrame:
    """Keep rows with no null in any column and no NaN in any floating column.

    Infinite values count as present, as in pandas' ``dropna``.
    """
    doubles = _double_cols(df)
    preds = [
        (~is_missing(c)) if c in doubles else F.col(c).isNotNull() for c in df.columns
    ]
    return df.where(_all(preds))


def drop_missing_in(df: DataFrame, cols) -> DataFrame:
    """Keep rows whose ``cols`` are neither null nor NaN; other columns are ignored."""
    return df.where(_all([F.col(c).isNotNull() & ~F.isnan(c) for c in cols]))


def keep_finite(df: DataFrame, cols) -> DataFrame:
    """Keep rows whose ``cols`` are all finite: not null, NaN or infinite.

    The explicit not-null tests are pushed into the Parquet scan.
    """
    return df.where(_all([F.col(c).isNotNull() & is_finite(c) for c in cols]))


def model_columns(df: DataFrame, features=C.FEATURE_SETS["full"], target: str = C.TARGET) -> DataFrame:
    """row_id, the features and the target renamed ``label``."""
    return df.select(C.ROW_ID, *features, F.col(target).alias(C.LABEL))


def finite_observations(points: DataFrame, *extra) -> DataFrame:
    """Points whose seven measurements, speed and label are all finite, copies
    included, as row_id, features, label and the ``extra`` columns."""
    rows = with_speed(points.select(C.ROW_ID, *C.SURFACE, C.TARGET, *extra)).withColumnRenamed(C.TARGET, C.LABEL)
    others = [c for c in rows.columns if c not in (C.ROW_ID, *C.FEATURE_SETS["full"], C.LABEL)]
    return keep_finite(rows, list(C.FEATURE_SETS["full"]) + [C.LABEL]).select(C.ROW_ID, *C.FEATURE_SETS["full"], C.LABEL, *others)


def clean_observations(points: DataFrame) -> DataFrame:
    """The clean observation rows: distinct points whose seven measurements,
    speed and label are all finite, as row_id, features and label.

    The finite filter runs before the repeated-row collapse (copies are
    identical, so the order does not change the result) and shrinks the
    shuffle to the kept rows and the ten columns used.
    """
    return distinct_rows(finite_observations(points))


def missing_counts(df: DataFrame, cols) -> DataFrame:
    """Null-or-NaN count of each column in one pass: (feature, n_missing)."""
    agg = df.agg(*[F.count_if(is_missing(c)).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (feature, n_missing)")
