"""Numeric parsing, cleaning and rounding."""

# A decimal with an optional sign and exponent, possibly padded with spaces.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Buckets are about 4% wide, and the natural logarithm of every finite magnitude is within 745 of zero.
_BUCKETS_PER_LOG_UNIT = 24
_LOG_LIMIT = 745


def literal(number: float) -> str:
    """Return a double literal. Spark parses a bare ``0.7`` as a decimal, whose products round differently."""
    return f"double('{float(number)!r}')"


def is_finite(value: str) -> str:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a plain decimal string as a double, or return null. A cast alone also accepts ``1d`` or ``0x1p3``."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"


def round_binary(value: str, decimals: int) -> str:
    """Round a double half to even, based on its exact binary value.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they treat 0.215 as a tie
    even though the stored value is slightly smaller.
    """
    return f"try_cast(replace(format_number({value}, {decimals}), ',', '') AS double)"


def magnitude_bucket(value: str) -> str:
    """Return an order-preserving, log-scale bucket id. About 70,000 buckets cover all doubles."""
    shifted_log = f"least(ln(abs({value})), {_LOG_LIMIT}) + {_LOG_LIMIT}"
    # ln(0) is null, so zero maps to bucket 0, between the negative and positive buckets.
    return (
        f"coalesce(int(signum({value}) * ({shifted_log}) * {_BUCKETS_PER_LOG_UNIT}), 0)"
    )
