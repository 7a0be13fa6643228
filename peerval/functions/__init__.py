"""Column helpers shared by the operators."""

from peerval.functions.dates import (
    is_quarter_end,
    month_end,
    next_quarter_end,
    previous_quarter_end,
    quarter_end,
)
from peerval.functions.numeric import finite_or_null, nan_to_null, safe_div

__all__ = [
    "finite_or_null",
    "is_quarter_end",
    "month_end",
    "nan_to_null",
    "next_quarter_end",
    "previous_quarter_end",
    "quarter_end",
    "safe_div",
]
