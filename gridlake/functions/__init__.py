"""Column builders: every scalar rule of the pipeline as a JVM-side expression."""

from gridlake.functions.columns import (
    asc_nulls_last,
    circuit_reference,
    composite_circuit_id,
    default_status,
    exact_avg,
    exact_sum,
    first_nonzero_label,
    first_nonzero_value,
    is_plain_decimal,
    is_slash_date_prefix,
    month_from_period,
    parse_date_prefix,
    parse_decimal,
    period_index,
    total_charges,
    year_from_period,
)

__all__ = [
    "asc_nulls_last",
    "circuit_reference",
    "composite_circuit_id",
    "default_status",
    "exact_avg",
    "exact_sum",
    "first_nonzero_label",
    "first_nonzero_value",
    "is_plain_decimal",
    "is_slash_date_prefix",
    "month_from_period",
    "parse_date_prefix",
    "parse_decimal",
    "period_index",
    "total_charges",
    "year_from_period",
]
