"""Column expressions shared by the operators: strict parsing and formatting."""

from graphloom.functions.columns import (
    field,
    fields_of,
    format_rank_line,
    format_tuple,
    is_strict_long,
    join_names,
    strict_long,
)

__all__ = [
    "field",
    "fields_of",
    "format_rank_line",
    "format_tuple",
    "is_strict_long",
    "join_names",
    "strict_long",
]
