"""SQL expressions for parsing the feeds' comma-delimited line format.

Lines are split on every comma. ASCII whitespace around commas is stripped, then trailing empty
fields are dropped. Quoting is not supported, and the start and end of the line are not trimmed.
"""

_NON_SPACE_WHITESPACE = "\t\n\v\f\r"


def split_line(line: str, num_fields: int) -> str:
    """Split a line into its first ``num_fields`` untrimmed parts plus the unsplit remainder.

    For performance, the regex replacement only runs on lines with whitespace other than spaces.
    """
    needs_regex = " OR ".join(
        f"contains({line}, chr({ord(char)}))" for char in _NON_SPACE_WHITESPACE
    )
    normalized = rf"regexp_replace({line}, r'(?:(?<!\s)\s++)?,\s*+', ',')"
    return f"split(if({needs_regex}, {normalized}, {line}), ',', {num_fields + 1})"


def field_at(parts: str, position: int, num_fields: int) -> str:
    """Extract the field at ``position`` from a split line, trimming spaces next to commas."""
    part = f"get({parts}, {position})"
    if position == 0:
        return f"rtrim({part})"
    if position < num_fields - 1:
        return f"trim({part})"
    return f"if(size({parts}) > {num_fields}, trim({part}), ltrim({part}))"


def has_fields(parts: str, num_fields: int) -> str:
    """Check that a split line has at least ``num_fields`` fields, ignoring trailing empty ones."""
    last_field = f"get({parts}, {num_fields - 1})"
    remainder = f"get({parts}, {num_fields})"
    return f"coalesce(trim({last_field}) != '' OR {remainder} RLIKE '[^, ]', false)"


def is_blank(text: str) -> str:
    """Check whether text is null, empty or all whitespace. Non-breaking spaces do not count."""
    return rf"coalesce({text} NOT RLIKE r'\P{{javaWhitespace}}', true)"


def trigrams(text: str) -> str:
    """Extract the distinct trigrams (three consecutive code points) from text."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).', 1))"
