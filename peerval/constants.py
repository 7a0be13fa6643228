"""Labels and fixed parameters shared by the valuation stages."""

import datetime as _dt

# Statement families in priority order: a ticker uses the first family whose
# income table holds it.
FAMILIES = ("normal", "bank", "insurance")

# Look-back horizon labels, in report order: the latest value, 1 to 10 years,
# and the whole history.
HORIZON_LATEST = "00 year"
HORIZON_MAX = "max year"
YEAR_HORIZONS = tuple(f"{n:02d} year" for n in range(1, 11))
HORIZONS = (HORIZON_LATEST,) + YEAR_HORIZONS + (HORIZON_MAX,)

# Forward-return windows: 1, 3, 5 and 10 years and the whole history.
RETURN_WINDOW_YEARS = {"01 Year": 1, "03 Year": 3, "05 Year": 5, "10 Year": 10}
RETURN_WINDOW_MAX = "Max Year"
RETURN_WINDOWS = tuple(RETURN_WINDOW_YEARS) + (RETURN_WINDOW_MAX,)

# Pseudo-peer under which the score-weighted signal of all peers is reported.
WEIGHTED_PEERS = "00 Wtd Peers"

# P/E bases: one quarter annualised, and trailing twelve months.
BASES = ("qtr", "ttm")

# Evaluate-flag values (after lower-casing, without trimming) that mark a target.
TARGET_FLAGS = ("y", "yes")

# Default valuation date; the valuation quarter is the last quarter end
# strictly before it.
DEFAULT_AS_OF = _dt.date(2026, 1, 15)

# Outlier cut: a K value is kept when its z-score is at most this.
OUTLIER_Z = 2.0
# K is truncated to an integer after scaling by this before the z-score.
OUTLIER_SCALE = 10000

# Forecast revenue arrives in millions.
FORECAST_REVENUE_UNIT = 1_000_000
