"""Defaults shared by the operators.

Every operator takes these as parameters; the values here are only defaults.
"""

from __future__ import annotations

import datetime as _dt

# The reporting day of the stored data: tenure and "future" checks are taken
# against this instant unless a caller passes its own ``as_of``.
DEFAULT_AS_OF = _dt.datetime(2027, 1, 9, 0, 0, 0)

# Label given to a missing genre, country or age group during cleaning.
UNKNOWN = "Unknown"

# Engagement tiers over average daily minutes, each closed on the right:
# (0, 30] Light, (30, 120] Medium, above 120 Heavy; 0 or less has no tier.
LIGHT_MAX = 30.0
MEDIUM_MAX = 120.0

# Text that CSV ingestion reads as a missing value, in every column.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "n/a", "None")

# Timestamp text layout of CSV files written and read by the library.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# A running time counts as parsed only when its trimmed text is a plain
# decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Full English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Largest catalogue, in rows, that joins may ship whole to every task: at a
# few hundred bytes per title that is well under 100 MB per executor. The
# catalogue does not grow with views or users; above this it is shuffled.
BROADCAST_MAX_ROWS = 250_000
