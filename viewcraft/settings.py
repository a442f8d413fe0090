"""Defaults shared by the jobs.

``DEFAULT_AS_OF`` replaces every use of the wall clock so that a job gives the
same answer whenever it runs.  Thresholds that decide labels are parameters of
the functions that use them; the values here are their defaults.
"""

from __future__ import annotations

# Reference time used when a job is not given one: the day after the last
# day of normal activity in the session tables.
DEFAULT_AS_OF = "2024-04-01 00:00:00"

# A session of at least this many minutes is a binge session.
BINGE_MINUTES = 120.0

# Valid watch minutes lie in [0, MAX_MINUTES].
MAX_MINUTES = 1440.0

# Tokens that landing files use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan", "None", "n/a", "<NA>")

# Requests allowed per rate key and minute, by exact request path; any other
# path gets DEFAULT_RATE_LIMIT.
ENDPOINT_RATE_LIMITS = {
    "/health": 100,
    "/events": 100,
    "/users": 50,
    "/shows": 50,
    "/analytics": 30,
}
DEFAULT_RATE_LIMIT = 20
RATE_WINDOW_SECONDS = 60
