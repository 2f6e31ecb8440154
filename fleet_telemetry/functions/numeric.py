"""SQL expressions for numeric checks and rounding that behave the same with ANSI mode on or off."""

# Values this close to zero are treated as floating-point error, e.g. the standard deviation of identical values.
EPSILON = 1e-9


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for infinities and NaN (which Spark sorts above infinity), null for null."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def zero_if_negligible(value: str, tolerance: float = EPSILON) -> str:
    """Return zero if the absolute value is below ``tolerance``, otherwise the value."""
    return f"if(abs({value}) < {tolerance}, 0D, {value})"


def floor_div(value: str, divisor: int) -> str:
    """Divide by a positive integer using exact arithmetic, rounding towards negative infinity."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def ceil_div(value: str, divisor: int) -> str:
    """Divide by a positive integer using exact arithmetic, rounding towards positive infinity."""
    return floor_div(f"({value}) + {divisor - 1}", divisor)


def sum_or_zero(value: str) -> str:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"
