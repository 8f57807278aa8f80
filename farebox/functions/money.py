"""Column expressions for fares, payment codes and rounding."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payment codes that have a published label.
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}
CARD, CASH = 1, 2

# Rate codes for the standard metered fare and the flat airport fare.
STANDARD_RATE, AIRPORT_RATE = 1, 2

# The nine charge columns, split by whether they count towards gross revenue.
REVENUE_CHARGES = (
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "cbd_congestion_fee",
)
OTHER_CHARGES = ("extra", "mta_tax", "improvement_surcharge", "airport_fee")


def gross_revenue() -> Column:
    """Return the sum of the revenue charges, or null if any of them is null."""
    return F.expr(" + ".join(REVENUE_CHARGES))


def fare_per_mile(guard: Literal["nonzero", "positive"] = "nonzero") -> Column:
    """Return fare per mile, or null if distance is 0 (or negative, with the ``positive`` guard)."""
    is_valid_distance = {
        "nonzero": "trip_distance <> 0",
        "positive": "trip_distance > 0",
    }[guard]
    return F.expr(
        f"CASE WHEN {is_valid_distance} THEN try_divide(fare_amount, trip_distance) END"
    )


def payment_label(code_col: str = "payment_type") -> Column:
    """Map a payment code to its label, or to null if the code is unlisted or null.

    Uses a CASE expression because six labels do not justify a join.
    """
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items()
    )
    return F.expr(f"CASE {code_col} {when_clauses} END")


def cents(amount_col: str) -> Column:
    """Convert an amount to integer cents, or to null if it is not finite or overflows.

    Rounds half away from zero based on the decimal representation, so 1.005 gives 101. Decimal
    rounding is slow, so it is applied only near a half cent.
    """
    is_near_half = f"abs({amount_col} * 100 - rint({amount_col} * 100)) > 0.25"
    return F.expr(
        f"try_cast(rint(if({is_near_half}, round({amount_col}, 2), {amount_col}) * 100) AS BIGINT)"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return a percentage correctly rounded to two decimal places, or 0.0 if ``denominator`` is 0.

    ``format_number`` rounds the exact binary value. ``round`` and ``bround`` first convert to the
    shortest decimal representation, which causes double rounding.
    """
    unrounded = f"coalesce(try_divide({numerator}, {denominator}), 0) * 100"
    return F.expr(f"CAST(replace(format_number({unrounded}, 2), ',') AS DOUBLE)")
