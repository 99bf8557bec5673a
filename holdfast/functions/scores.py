"""Expressions for classifying and formatting churn scores in reports. Functions take and return SQL strings."""

from holdfast.functions.sql import double

# Default churn probability at or above which a customer is flagged.
DECISION_THRESHOLD = 0.7

# Risk levels and the inclusive lower probability bounds for Medium and High.
RISK_LEVELS = ("Low", "Medium", "High")
MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7


def risk_level(probability: str) -> str:
    """Map a probability to Low, Medium or High. Nulls propagate."""
    return f"""CASE
        WHEN {probability} < {double(MEDIUM_RISK_THRESHOLD)} THEN 'Low'
        WHEN {probability} < {double(HIGH_RISK_THRESHOLD)} THEN 'Medium'
        WHEN {probability} IS NOT NULL THEN 'High'
    END"""


def confidence(probability: str) -> str:
    """Compute prediction confidence, ranging from 0 at probability 0.5 to 1 at probability 0 or 1."""
    return f"2D * abs({probability} - 0.5D)"


def customer_ref(row_number: str) -> str:
    """Format a row number as a customer reference, such as ``CUST-007``."""
    return f"format_string('CUST-%03d', {row_number})"


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage, such as ``93.4%``."""
    return f"IF({fraction} IS NULL, NULL, format_string('%.1f%%', 100D * {fraction}))"


def format_dollars(amount: str) -> str:
    """Format an amount in whole dollars, such as ``$12,346`` or ``-$25``, rounding half away from zero."""
    return f"concat(IF(round({amount}) < 0, '-$', '$'), format_number(abs(round({amount})), 0))"
