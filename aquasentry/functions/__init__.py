"""Column expressions shared by batch and streaming code (all JVM-side built-ins)."""

from aquasentry.functions.columns import (
    complete,
    double_text,
    exact_flag,
    keyed_bucket,
    lenient_flag,
    non_negative,
    trimmed,
    verdict_text,
)

__all__ = [
    "complete",
    "double_text",
    "exact_flag",
    "keyed_bucket",
    "lenient_flag",
    "non_negative",
    "trimmed",
    "verdict_text",
]
