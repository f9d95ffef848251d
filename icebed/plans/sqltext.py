"""Text snippets for the reference SQL (DuckDB dialect) kept beside the jobs.

DuckDB may fold ``isnan`` and range tests using Parquet column statistics,
which do not record NaN; testing the printed value cannot be folded away.
"""


def missing(c: str) -> str:
    """Null or NaN."""
    return f"({c} IS NULL OR lower(CAST({c} AS VARCHAR)) LIKE '%nan')"


def present(c: str) -> str:
    return f"(NOT {missing(c)})"


def finite(c: str) -> str:
    """Not null, NaN or infinite."""
    return f"({c} IS NOT NULL AND lower(CAST({c} AS VARCHAR)) NOT IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity'))"


def key(salt: str, seed: int = 42) -> str:
    """The seeded 60-bit row key of the samplers."""
    return f"('0x' || substr(md5('{salt}:{seed}:' || CAST(row_id AS VARCHAR)), 1, 15))::BIGINT"
