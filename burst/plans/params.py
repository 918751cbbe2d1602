"""Default run parameters of the report jobs.

The jobs take these as keyword arguments; the defaults are what a
command-line run uses when none are given.
"""

from __future__ import annotations

import datetime as dt

RUN_DATE = dt.date(2025, 10, 1)
SENDER = "reports@example.com"
SUBJECT_PREFIX = "Request status"
BCC_ADDR = "audit@example.com"
AREA_BODY = "<p>Please find attached the sample request status of your area.</p>"
DIGEST_HEADER = "<p>Sample request status of your territory:</p>"
DIGEST_FOOTER = "<p>This message was generated from the request export.</p>"
DIVISION_HEADER = "<p>Sample request summary of your division:</p>"

MIN_AGE_DAYS = 14
MAX_TRANSIT_DAYS = 10
LAG_DAYS = 30
REPEAT_DAYS = 30
MAX_ROWS = 1000
PILOT_CODES = ("1000007", "2000003")
PILOT_AREA_CODES = ("4000003",)
PILOT_DIVISION_CODES = (790, 520)
TOP_K = 5
LARGEST_K = 10
RELATIVE_ERROR = 0.05
