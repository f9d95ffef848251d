"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Width of the seeded row key: 15 hex digits of an MD5 digest fit a signed long.
KEY_HEX_DIGITS = 15
KEY_BITS = 4 * KEY_HEX_DIGITS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a number that is not null, NaN or infinite; never null itself.

    NaN compares above +Infinity in Spark, so one comparison rejects NaN and
    both infinities, and NULL falls to false through ``coalesce``.
    """
    return F.coalesce(F.abs(col(c)) < F.lit(INF), F.lit(False))


def is_missing(c: str | Column) -> Column:
    """True for null or NaN; infinite values count as present."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def speed(vx: str | Column = "surf_vx", vy: str | Column = "surf_vy") -> Column:
    """Surface speed sqrt(vx^2 + vy^2); null, NaN and infinity propagate."""
    x, y = col(vx), col(vy)
    return F.sqrt(x * x + y * y)


def speed_squared(vx: str | Column = "surf_vx", vy: str | Column = "surf_vy") -> Column:
    """Squared surface speed vx^2 + vy^2, without the square root."""
    x, y = col(vx), col(vy)
    return x * x + y * y


def row_key(row_id: str | Column, salt: str, seed: int) -> Column:
    """Seeded pseudo-random key of a row: a uniform 60-bit integer.

    It is the first 15 hex digits of md5('<salt>:<seed>:<row_id>').  It depends
    only on the row id, the salt and the seed, so every sampler built on it
    repeats whatever the partitioning, row order or cluster size.  Different
    salts give independent draws for sampling and splitting.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), col(row_id).cast("string")))
    return F.conv(F.substring(digest, 1, KEY_HEX_DIGITS), 16, 10).cast("bigint")


# A decimal number in fixed or exponent form with an optional sign.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Text that stands for infinities and NaN, compared in lower case after trimming.
_POS_INF = ["inf", "+inf", "infinity"]
_NEG_INF = ["-inf", "-infinity"]
_NAN = ["nan"]


def parse_number(c: str | Column) -> Column:
    """Text cell to double: a decimal gives its value, inf / -inf / nan give
    the special values, and anything else (empty, NA, N/A, null, junk) is null."""
    t = F.lower(F.trim(col(c)))
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(t.isin(_POS_INF), F.lit(INF))
        .when(t.isin(_NEG_INF), F.lit(-INF))
        .when(t.isin(_NAN), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def _exact_decimal(x: Column) -> Column:
    """The double as DECIMAL(38, 12), or null beyond 10^26, where that type ends."""
    return x.try_cast("decimal(38,12)")


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, on the decimal value.

    Going through DECIMAL(38, 12) rounds the exact decimal expansion of the
    double, the way a printed report does, instead of the binary value.  Beyond
    10^26 a double has no fractional digits left, so it is returned as it is.
    """
    x = col(c)
    exact = F.round(_exact_decimal(x), digits).cast("double")
    return F.when(is_finite(x), F.coalesce(exact, x))


def format_fixed(c: str | Column, digits: int) -> Column:
    """Print a double with exactly ``digits`` decimals, half away from zero,
    no thousands separators; null and non-finite values print as 'nan'.
    Values beyond 10^26 (whole numbers as doubles) print by ``format_string``."""
    x = col(c)
    rounded = F.round(_exact_decimal(x), digits).cast(f"decimal(38,{digits})").cast("string")
    wide = F.format_string(f"%.{int(digits)}f", x)
    return F.when(is_finite(x), F.coalesce(rounded, wide)).otherwise(F.lit("nan"))
