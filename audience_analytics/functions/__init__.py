"""Column expressions: normalisation, rounding, UTC calendar parts and CSV cell parsing."""

from audience_analytics.functions.columns import (
    completion_ratio,
    fixed10,
    is_blank_query,
    month_of,
    normalize_query,
    round_half_up,
    utc_date,
    utc_month,
)
from audience_analytics.functions.csv_cells import (
    is_unparsable,
    parse_cell,
    split_cells,
    split_header,
)

__all__ = [
    "completion_ratio",
    "fixed10",
    "is_blank_query",
    "is_unparsable",
    "month_of",
    "normalize_query",
    "parse_cell",
    "round_half_up",
    "split_cells",
    "split_header",
    "utc_date",
    "utc_month",
]
