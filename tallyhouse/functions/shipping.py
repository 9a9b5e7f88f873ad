"""Classify shipments as on time, delayed or undelivered."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# The only status with special handling. It must match exactly.
DELIVERED = "delivered"

ON_TIME = "on_time"
DELAYED = "delayed"
UNDELIVERED = "undelivered"

# Falsy JSON values that mean "not late": null, false, any zero, "", [] and {}.
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_NOT_LATE_PATTERNS = (
    "null",
    "false",
    r"-?0(\.0+)?([eE][+-]?[0-9]+)?",
    '""',
    rf"\[{_WHITESPACE_PATTERN}\]",
    rf"\{{{_WHITESPACE_PATTERN}\}}",
)


def late_flag(mark: Column) -> Column:
    """Check whether a late indicator, given as JSON text, is truthy. Never returns null.

    Carriers send arbitrary values in this field. Only a missing, false, zero or empty value means "not late", so the
    strings ``"false"`` and ``"0"`` count as late, as does invalid JSON.
    """
    return mark.isNotNull() & ~mark.rlike(
        rf"\A{_WHITESPACE_PATTERN}({'|'.join(_NOT_LATE_PATTERNS)}){_WHITESPACE_PATTERN}\z"
    )


def shipment_class(status: Column, is_late: Column) -> Column:
    """Classify a shipment: on time if delivered (even if flagged late), else delayed if flagged, else undelivered."""
    return (
        when(status == DELIVERED, ON_TIME).when(is_late, DELAYED).otherwise(UNDELIVERED)
    )
