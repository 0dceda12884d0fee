"""Column expressions shared by the operators."""

from caseflow.functions.columns import (
    integer_text,
    lenient_count,
    local_date,
    parse_day,
    valid_integer,
)

__all__ = ["integer_text", "lenient_count", "local_date", "parse_day", "valid_integer"]
