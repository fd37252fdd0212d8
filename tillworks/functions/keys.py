"""Join keys for matching sales to customers, and the country-to-region mapping."""

from collections.abc import Mapping, Sequence

from tillworks.functions.sql import comma_list, quoted
from tillworks.functions.text import is_blank

RegionRules = Mapping[str, Sequence[str]]

# Country codes by region. Unlisted codes map to the fallback region.
REGION_COUNTRIES: RegionRules = {"EU": ("POL", "UK"), "US": ("US",)}
FALLBACK_REGION = "UNDEF"
REGIONS = (*REGION_COUNTRIES, FALLBACK_REGION)

REGION_ARRAY = f"array({comma_list(map(quoted, REGIONS))})"


def normalize_phone(phone: str) -> str:
    """Remove spaces from a phone number. Tabs, dashes and brackets are preserved."""
    return f"replace({phone}, ' ', '')"


def is_valid_phone(phone: str) -> str:
    """Check that a normalized phone is ``+`` followed by digits, not the all-zero placeholder."""
    return rf"{phone} RLIKE r'^\+0*+[1-9][0-9]*+\z'"


def extract_phone_digits(phone: str) -> str:
    """Extract the ASCII digits from a phone number."""
    return f"regexp_replace({phone}, '[^0-9]+', '')"


def normalize_name(name: str) -> str:
    """Lowercase a name and trim leading and trailing spaces. Accents are preserved."""
    return f"lower(trim({name}))"


def match_key(phone: str, last_name: str) -> str:
    """Build the case-sensitive join key for sales and customers: ``<phone>;<last name>``."""
    return f"concat_ws(';', coalesce({normalize_phone(phone)}, ''), coalesce({last_name}, ''))"


def country_to_region(country_code: str, rules: RegionRules = REGION_COUNTRIES) -> str:
    """Map a country code to its region by exact match. A blank code maps to null."""
    when_clauses = " ".join(
        f"WHEN {country_code} IN ({comma_list(map(quoted, codes))}) THEN {quoted(region)}"
        for region, codes in rules.items()
    )
    return f"CASE {when_clauses} WHEN NOT {is_blank(country_code)} THEN '{FALLBACK_REGION}' END"
