"""Data quality check suites for the warehouse tables."""

from __future__ import annotations

from tripmart.models.reports import REPORT_KEY, REPORT_MEASURES
from tripmart.quality.checks import (
    QueryCheck,
    accepted_values,
    non_negative,
    not_null,
    positive,
    primary_key,
    unique,
)

ACCEPTED_PAYMENT_CODES = (1, 2, 3, 4, 5)
PAYMENT_CODE_CHECK = accepted_values("payment_type", ACCEPTED_PAYMENT_CODES)

PAYMENT_LOOKUP_CHECKS = (
    not_null("payment_type_id"),
    unique("payment_type_id"),
    not_null("payment_type_name"),
)

STAGING_CHECKS = (
    not_null("pickup_datetime"),
    QueryCheck(
        "non_negative_total_amount",
        "SELECT count_if(total_amount < 0) FROM {table}",
        expected=0,
    ),
)

# A charge and its refund may not cancel exactly in a floating-point sum.
SUM_TOLERANCE = 1e-6
REPORT_CHECKS = (
    positive("trip_count"),
    *(non_negative(measure, SUM_TOLERANCE) for measure in REPORT_MEASURES),
)
REPORT_KEY_CHECK = primary_key(*REPORT_KEY)
