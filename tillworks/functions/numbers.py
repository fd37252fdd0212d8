"""Strict numeric parsing: malformed or out-of-range input becomes null."""

DECIMAL_TYPE = "decimal(38,18)"

# Accepted formats. A plain cast would also accept "NaN", "1d", "0x1p3" and control characters.
_INTEGER_PATTERN = r"^\s*+[+-]?+[0-9]++\s*+\z"
_NUMBER_PATTERN = (
    r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS int), NULL)"


def parse_number(text: str) -> str:
    """Parse decimal or scientific notation as a double; null if invalid or magnitude >= 10^20."""
    value = f"try_cast({text} AS double)"
    return (
        f"if({text} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < 1e20, {value}, NULL)"
    )


def to_shortest_decimal(number: str) -> str:
    """Convert a double to the shortest decimal that round-trips, rounded half up to 18 places.

    A cast normally does this, but some JVMs emit extra digits at magnitudes of 10^16 and above.
    In that range, the last five digits are rounded to the coarsest unit that preserves the double.
    """
    low_digits = f"({number} % 1e5)"
    candidates = f"transform(array(1e5, 1e4, 1e3, 1e2, 1e1, 1e0), unit -> rint({low_digits} / unit) * unit)"
    coarsest = f"filter({candidates}, ending -> {number} + (ending - {low_digits}) = {number})[0]"
    large_value = (
        f"bigint(rint(({number} - {low_digits}) / 1e5)) * 100000BD + bigint({coarsest})"
    )
    return f"if(abs({number}) >= 1e16, cast({large_value} AS {DECIMAL_TYPE}), cast({number} AS {DECIMAL_TYPE}))"
