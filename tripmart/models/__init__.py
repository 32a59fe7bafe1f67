"""Models trained on bookings: fares, demand, hotel attach rate, segments and destinations."""

from datetime import date

# Train/holdout split: models train on travel before this date and score travel on or after it.
CUTOFF = date(2026, 1, 1)
