"""Column expressions shared by the operators (all JVM-side built-ins)."""

from icebed.functions.expressions import (
    is_finite,
    is_missing,
    row_key,
    speed,
    speed_squared,
    parse_number,
    round_half_away,
    format_fixed,
    KEY_BITS,
)

__all__ = [
    "is_finite",
    "is_missing",
    "row_key",
    "speed",
    "speed_squared",
    "parse_number",
    "round_half_away",
    "format_fixed",
    "KEY_BITS",
]
