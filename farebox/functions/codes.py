"""Decoding of coded values into labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes of the trip records and their labels.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Label of a payment code outside the list above, null included.
PAYMENT_TYPE_OTHER = "EMPTY"


def decode_codes(c: Column | str, mapping: Mapping, default: str | None = None) -> Column:
    """Map code values to labels with one ``CASE`` expression; others get ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == F.lit(code), F.lit(label)) if expr is None else expr.when(col == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def payment_type_description(c: Column | str) -> Column:
    """Label of a payment type code; unknown or null codes read ``EMPTY``."""
    return decode_codes(c, PAYMENT_TYPES, PAYMENT_TYPE_OTHER)
