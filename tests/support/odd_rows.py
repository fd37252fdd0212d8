"""Edge-case tables: ties, duplicates, nulls, malformed values and a hot key in a third of the rows.

All names, phone numbers and cardholders are synthetic, and the corruption is intentional.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache

_START_TIME = datetime(2026, 2, 16)

_NAMES = [
    "NOWAK",
    "NOVAK",
    "nowak",
    "ŻÓŁW",
    "ZÓŁW",
    "ИВАНОВ",
    "A;B",
    "O'HARA",
    "𝒜B",
    "AB",
    "",
]
_PHONES = [
    *(f"+48 {number}" for number in range(100, 130)),
    *("+48100", "+48-100", "+48\t101", "+000", "none", "+48 100;A"),
]
_HOT_KEY = ("HOT", "+1 555")
_WALK_IN = ("WALK-IN", "+000")
_COUNTRIES = [
    "POL",
    "POL",
    "UK",
    "US",
    "US",
    "us",
    "XX",
    "TWICE",
    "",
    "\u2003",
    "\u00a0",
    "\x1c",
]
_STORES = ["S1", "S1", "S2", "S3", "S4", "TWICE", "UNLISTED", ""]
_CURRENCIES = ["EUR", "EUR", "USD", "NIL", "NEG", "TWICE", "UNLISTED", "EUR "]
_QUANTITIES = ["1", "1", "1", "2", "-1", "0", "+03", "2147483647"]
_PRICES = [
    "9.99",
    "9.99",
    "9.990",
    "10.20",
    "10.2",
    "0.005",
    "-0.015",
    "1e-3",
    "5.",
    ".5",
    "6e-19",
]
_INVALID_NUMBERS = [
    "",
    "x",
    "NaN",
    "Infinity",
    "4%",
    "1d",
    "0x10",
    "1e20",
    "1 2",
    "\x011",
    "٣",
]
_SEPARATORS = [", ", ", ", ", ", ",", " , ", ",\t", "\r,\x0b"]

_LOOKUPS = {
    "country_feed": [
        "POL, POLAND",
        "US, USA, x",
        "TWICE, A",
        "TWICE, A",
        "UK, ",
        " XX, X",
        None,
    ],
    "store_feed": [
        *("S1, ALPHA", "S2, ALPHA", "S3, Żabka", "S4, 𝒜lpha ", "TWICE, A", "TWICE, B"),
        *(", NAMELESS", "S1", "", None),
    ],
    "discount_feed": [
        *("EUR, 2", "USD, 5.50", "NIL, 0", "NEG, -1e0", "TWICE, 3", "TWICE, 3.0"),
        *("EUR, 4%", "currency, percent", "USD, ", None),
    ],
}


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows for each input table, keyed by table name."""
    rng = random.Random(7)
    buyers = [(rng.choice(_NAMES), rng.choice(_PHONES)) for _ in range(150)]
    return {
        **{table: list(enumerate(lines)) for table, lines in _LOOKUPS.items()},
        "customer_feed": _customers(rng, buyers[:110]),
        "sale_feed": _sales(rng, buyers[20:]),
        "pos_transactions": _generate_payments(rng),
        "match_reviews": _generate_reviews(rng),
        "ticks": _ticks(rng),
        "tally_feed": _generate_tallies(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a coarse grid so that ties and exact boundary values are common."""
    return _START_TIME + timedelta(
        days=rng.choice([0, 3, 6, 13, 20, 27, 28, 34, 35, 38]),
        minutes=rng.choice([0, 0, 5, 10, 30, 60, 150, 420, 1439]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_line(rng: random.Random, fields: list[str]) -> str | None:
    separator = rng.choice(_SEPARATORS)
    line = separator.join(fields)
    truncated = separator.join(fields[:-1])
    corrupted = [
        None,
        "",
        truncated,
        f"{truncated}, ,",
        f"{truncated},,x",
        f"{line}, extra",
        f"{line} , ",
        f" {line} ",
    ]
    return rng.choice(corrupted) if rng.random() < 0.12 else line


def _customers(rng: random.Random, buyers: list[tuple[str, str]]) -> list[tuple]:
    rows = [
        (
            -5,
            _START_TIME + timedelta(days=3),
            "ANN, {}, POL, HEL, PIER 1, {}".format(*_HOT_KEY),
        )
    ]
    for line_id in range(300):
        is_hot_key = line_id % 3 == 0
        name, phone = _HOT_KEY if is_hot_key else rng.choice(buyers)
        first_name = rng.choice(["ANN", "ANN", "Ann", ""])
        city = rng.choice(["HEL", "ŁÓDŹ"])
        country = "US" if is_hot_key else rng.choice(_COUNTRIES)
        address = f"{rng.choice(['LONG MARKET ROAD', 'PIER'])} {rng.randrange(12)}"
        received_at = _random_timestamp(rng) + timedelta(days=3 * is_hot_key)
        fields = [first_name, name, country, city, address, phone]
        rows.append((line_id * 7, received_at, _random_line(rng, fields)))
    return rows


def _sales(rng: random.Random, buyers: list[tuple[str, str]]) -> list[tuple]:
    rows = []
    for line_id in rng.sample(range(-100, 1100), 1200):
        name, phone = [_HOT_KEY, _WALK_IN, rng.choice(buyers)][
            rng.choice([0, 0, 1, 2, 2, 2])
        ]
        numbers = [
            rng.choice(_QUANTITIES),
            rng.choice(_PRICES),
            rng.choice(["0.00", "0", "0.125"]),
        ]
        if rng.random() < 0.06:
            numbers[rng.randrange(3)] = rng.choice(_INVALID_NUMBERS)
        receipt_line = [
            rng.choice(_STORES),
            f"P{rng.randrange(9)}",
            f"T{rng.randrange(90)}",
        ]
        line = _random_line(
            rng, [name, phone, *receipt_line, *numbers, rng.choice(_CURRENCIES)]
        )
        received_at = _random_timestamp(rng)
        event_time = received_at - timedelta(
            minutes=rng.choice([0, 0, 1, 60, 61, -1, 1440])
        )
        sold_at = rng.choice(
            [None, datetime(1969, 12, 31, 23, 59, 59, 5), *[event_time] * 18]
        )
        rows.append(
            (line_id, rng.choice([None, 1, 1, 2, 3]), sold_at, received_at, line)
        )
    return rows


def _generate_payments(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id in range(300):
        timestamp = _random_timestamp(rng)
        zone = rng.choice(
            [*"ZZZZZZZZZZ", "+00:05", "-05:30", "+14:00", "+14:01", "", "z", "Z "]
        )
        invalid = [
            None,
            "2026-02-30T10:00:00Z",
            "1899-12-31T10:00:00Z",
            "2026-03-01T24:00:00Z",
        ]
        raw_timestamp = rng.choice(
            [*invalid, *[f"{timestamp:%Y-%m-%dT%H:%M:%S}{zone}"] * 40]
        )
        cardholder = rng.choice(
            [None, "NOWAK/ANNA", "  Żółw /X/Y", "/ANNA", "CARD", "\tA "]
        )
        amount = rng.choice(
            [None, *map(Decimal, ["9.99", "9.99", "10.20", "-9.99", "0.00"])]
        )
        location = rng.choice([None, *_STORES]), rng.choice([None, "L1", "L2"])
        rows += [
            (message_id, timestamp, cardholder, raw_timestamp, *location, amount)
        ] * rng.choice([1, 1, 1, 2])
    return rows + rows[:1] * 180


def _generate_reviews(rng: random.Random) -> list[tuple]:
    verdicts = [None, True, False, False]
    return [
        (
            review_id,
            rng.randrange(1300),
            rng.randrange(320) * 7,
            _random_timestamp(rng),
            rng.choice(verdicts),
        )
        for review_id in range(150)
    ]


def _ticks(rng: random.Random) -> list[tuple]:
    rows = [(9, seq_no, None, _START_TIME) for seq_no in (-3, 63, 64, 128, 2**63 - 1)]
    for run_id, length in enumerate([400, 80, 80, 64, 65, 3, 1]):
        run_start = _START_TIME + timedelta(seconds=rng.choice([-30, 0, 0.1, 3590]))
        for seq_no in range(length):
            event_time = run_start + timedelta(seconds=seq_no / 4)
            for _ in range(rng.choice([0, 2, *[1] * 12])):
                delay = timedelta(
                    seconds=rng.choice([-3, 0.25, 1, 12, 700, 5400, *[0] * 14])
                )
                reported_time = event_time if rng.random() < 0.97 else None
                rows.append((run_id, seq_no, reported_time, event_time + delay))
    return rows + rows[50:51] * 300


def _generate_tallies(rng: random.Random) -> list[tuple]:
    lines = [
        *_QUANTITIES * 3,
        *_INVALID_NUMBERS,
        " 7\t",
        "1.0",
        "2147483648",
        "-2147483648",
        None,
    ]
    timestamps = [
        None,
        *(_START_TIME + timedelta(seconds=step / 2) for step in range(-4, 12)),
    ]
    return [
        (line_id, rng.choice(timestamps), rng.choice(lines)) for line_id in range(300)
    ]
