"""Column expressions used by the rules (no Python UDFs)."""

from carepath.functions.numbers import (
    DECIMAL,
    bad_decimal,
    bad_integer,
    canonical_text,
    floor_zero,
    rounded_quotient,
    strict_decimal,
    strict_integer,
    try_decimal,
    try_integer,
)
from carepath.functions.stamps import (
    DEFAULT_MARK,
    calendar_days,
    newest,
    or_default,
    plus_millis,
    ts_literal,
)

__all__ = [
    "DECIMAL", "DEFAULT_MARK", "bad_decimal", "bad_integer", "calendar_days",
    "canonical_text", "floor_zero", "newest", "or_default", "plus_millis",
    "rounded_quotient", "strict_decimal", "strict_integer", "try_decimal",
    "try_integer", "ts_literal",
]
