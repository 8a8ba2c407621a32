"""Small test tables in which nearly every row is an edge case.

All names, chats and malformed lines are synthetic. Values are sampled from short lists to produce
duplicate keys, tied timestamps and key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from random import Random

from covermill.schemas import EXTRACT_HEADER

_START = datetime(2019, 10, 2, 9, 0)
_TICK = timedelta(microseconds=1)

# The last two sort one way by code point and the other way in UTF-16.
_PROFESSIONS = [
    "Pilot",
    "pilot",
    "Baker",
    "Tuner, piano",
    " ",
    "\uff21rtist",
    "\U0001f3a8",
]
_CUSTOMERS = [
    "70",
    "70",
    "70",
    "71",
    "72",
    "73",
    "74",
    "75",
    "076",
    " 77 ",
    "76",
    "77",
    "00",
    "",
]
_STATES = ["AA", "AA", "AA", "BB", "CC", "DD", "aa", " AA", "", "ZZ"]
_NETWORKS = [
    "Net One",
    "Net-One",
    "Net One!",
    " Net  One ",
    "Réseau",
    "网络",
    "",
    "a~b",
    "back\\slash",
    'say "hi"',
]
_URLS = [
    "https://a.example",
    "http://b.example",
    "httpx",
    "https",
    "HTTP://c.example",
    " http://d.example",
    "",
]
_MARKETS = ["Individual", "Individual", "Small Group", ""]
_VALID_IDS = ["1", "1", "1", "2", "3", "+2", "003", "-4", "2147483647", "-2147483648"]
_INVALID_IDS = [
    "",
    " 1",
    "2 ",
    "1.0",
    "1e1",
    "x",
    "2147483648",
    "+",
    "١",
    "\t1",
    "9" * 30,
]
_DAYS = [
    date(2019, 10, 1),
    date(2019, 10, 1),
    date(2019, 10, 2),
    date(2019, 9, 30),
    date(2020, 2, 29),
]
_EDGE_CASE_DATES = [
    *(
        "2019-10-1",
        "1-10-2019",
        "2019-10-02",
        "02-10-2019",
        "2019-02-29",
        "31-04-2019",
        "2019/10/01",
        "",
    ),
    *(
        "2019-10",
        "2019-10-01 ",
        "2019-10-01T00",
        "1500-01-01",
        "10-10-1582",
        "9999-12-31",
        "2019-13-01",
    ),
]
_AGES = [
    "30",
    "30",
    "41",
    "55",
    " 41",
    "41.5",
    "+7",
    "-1",
    "999",
    "n/a",
    "1e2",
    "NaN",
    ".5",
    "99999999999",
]
_WORDS = [
    *["claim"] * 6,
    *(
        "late",
        "late",
        "refund",
        "refund",
        "card",
        "card",
        "the",
        "the",
        "my",
        "The",
        "Claim",
        "claim,",
        "(claim)",
    ),
    *(
        "",
        "",
        "?!",
        "café",
        "cafe\u0301",
        "ÉTÉ",
        "a\tb",
        "a\u00a0b",
        "\uff21",
        "\U0001f600",
        "K-123",
    ),
]


def _maybe_replace(
    rng: Random, value: object, replacements: Sequence, probability: float = 0.15
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _quote_cell(cell: str) -> str:
    return '"' + cell.replace('"', '""') + '"'


def _random_text(rng: Random) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.randint(1, 9)))


def _random_record_fields(rng: Random) -> list[str]:
    if rng.random() < 0.3:
        return [
            "AA",
            "PORTAL",
            "Net One",
            "https://a.example",
            "70",
            "Individual",
            "No",
        ]
    field_choices = (
        _STATES,
        ["PORTAL", "DIRECT", ""],
        _NETWORKS,
        _URLS,
        _CUSTOMERS,
        _MARKETS,
        ["Yes", "No", ""],
    )
    return [rng.choice(values) for values in field_choices]


def _random_extract_line(rng: Random, date_format: str) -> str:
    ids = [_maybe_replace(rng, rng.choice(_VALID_IDS), _INVALID_IDS) for _ in range(2)]
    cells = [
        *ids,
        _maybe_replace(
            rng, rng.choice(_DAYS).strftime(date_format), _EDGE_CASE_DATES, 0.3
        ),
        *_random_record_fields(rng),
    ]
    line = ",".join(cells)
    edge_case_lines = [
        *(
            "",
            "  ",
            EXTRACT_HEADER,
            ",,,,,,,,,",
            f"#{line}",
            f"{line},",
            f'{line},,""',
            f"{line},extra",
        ),
        ",".join(cells[:9]),
        ",".join(cells[:3]),
        ",".join(map(_quote_cell, cells)),
        ",".join([*cells[:5], _quote_cell("Net, Ltd"), *cells[6:]]),
        ",".join([*cells[:5], "long " * 2_000, *cells[6:]]),
    ]
    return _maybe_replace(rng, line, edge_case_lines, 0.3)


def _random_extract_files(rng: Random, date_format: str) -> dict[str, list[str]]:
    def generate_lines(count: int) -> list[str]:
        return [_random_extract_line(rng, date_format) for _ in range(count)]

    short_lines = generate_lines(12)
    headerless_lines = generate_lines(20)
    return {
        "large": [EXTRACT_HEADER, *generate_lines(400)],
        "short": [EXTRACT_HEADER, *short_lines],
        "again": [EXTRACT_HEADER, *short_lines],
        "Again": [EXTRACT_HEADER, *short_lines],
        "reversed": [EXTRACT_HEADER, *reversed(short_lines)],
        "lower": [EXTRACT_HEADER.lower(), EXTRACT_HEADER, *generate_lines(10)],
        "kelvin": [EXTRACT_HEADER.replace("k", "\u212a"), *generate_lines(3)],
        "headless": [*headerless_lines, headerless_lines[0]],
        "blank first": ["", EXTRACT_HEADER, "", *generate_lines(5)],
        "header only": [EXTRACT_HEADER],
        "odd/name=%20": [
            EXTRACT_HEADER,
            "," * 30_000,
            '1,1,0219-10-01,AA,\uffff,"\x00""",http,70,Individual,No',
        ],
    }


def _random_mixed_line(rng: Random) -> str:
    profession = rng.choice(_PROFESSIONS)
    profession = _quote_cell(profession) if "," in profession else profession
    cells = [
        rng.choice([*_CUSTOMERS, "78"]),
        rng.choice(["Ann", "Bo"]),
        "Li",
        rng.choice(_AGES),
        profession,
    ]
    line = ",".join(cells)
    replacements = [
        *(
            "",
            " ",
            ",",
            ",,,,",
            "AA,Aland",
            "BB,Bland",
            "BB,",
            "CC,Cland,,",
            "ZZ,Zland",
            ",Nameless",
            'AA,"A, land"',
        ),
        *(
            f"{line},",
            f"{line},extra",
            f"{cells[0]},,Li,30,Pilot",
            f"{cells[0]},Ann,Li,30,",
            "70,Ann,Li",
            "70,Ann,,,",
        ),
    ]
    return _maybe_replace(rng, line, replacements, 0.4)


def _random_chat_line(rng: Random) -> str:
    chat_id = _maybe_replace(rng, rng.choice(_VALID_IDS), _INVALID_IDS)
    text = _random_text(rng)
    malformed_lines = [
        "",
        "~",
        "~~~",
        "4~~c",
        f"4~{text}",
        f"4~{text}~",
        f"4~{text}~~x",
        f"4~{text}~c~",
        f"4~a~{text}~c",
    ]
    return _maybe_replace(
        rng, f"{chat_id}~{text}~{rng.choice('ccaaC')}", malformed_lines, 0.2
    )


def _build_line_rows(
    rng: Random,
    files: dict[str, list[str]],
    get_arrival_time: Callable[[str], datetime],
) -> list[tuple]:
    """Return line rows in random order, with non-contiguous line IDs interleaved across files."""
    ids = rng.sample(range(-1_000, 100_000), sum(map(len, files.values())))
    rows = []
    for name, lines in files.items():
        line_ids, arrived_at = sorted(ids.pop() for _ in lines), get_arrival_time(name)
        rows += [
            (line_id, name, arrived_at, line) for line_id, line in zip(line_ids, lines)
        ]
    rng.shuffle(rows)
    return rows


def _random_chat_lines(rng: Random) -> list[tuple]:
    second = timedelta(seconds=1)
    offsets = [
        -_TICK,
        0 * second,
        20 * second,
        50 * second - _TICK,
        50 * second,
        200 * second,
        249 * second,
    ]
    arrival_times = {
        f"chat{index}": _START + offset for index, offset in enumerate(offsets)
    }
    files = {
        name: [_random_chat_line(rng) for _ in range(30)] for name in arrival_times
    }
    files["all broken"], arrival_times["all broken"] = [
        "",
        "x~hello hello~c",
    ], _START + 400 * second
    return _build_line_rows(rng, files, arrival_times.get)


def _records(rng: Random) -> list[tuple]:
    historical_dates = [
        date(2018, 12, 31),
        date(2019, 1, 1),
        date(2019, 3, 5),
        date(2019, 6, 30),
        date(2019, 7, 1),
    ]
    rows = []
    for _ in range(700):
        ids = [int(rng.choice(_VALID_IDS[:7])) for _ in range(2)]
        string_fields = _random_record_fields(rng)
        string_fields[2] = _maybe_replace(
            rng,
            string_fields[2],
            ["two\nlines", "cr\r\nlf", "a,b", '"', "x" * 5_000],
            0.05,
        )
        day = _maybe_replace(
            rng, rng.choice(_DAYS), [*historical_dates, date(1500, 1, 1)], 0.3
        )
        rows.append(
            [
                _maybe_replace(rng, value, [None], 0.05)
                for value in (*ids, day, *string_fields)
            ]
        )

    chain_ids = rng.sample(range(100, 130), 12) + [-(2**62), 2**62]
    edges = [*zip(chain_ids, chain_ids[1:]), (50, None), (None, 51), (None, None)]
    rows += [
        [*edge, date(2019, 6, 30), "EE", None, None, None, "79", None, None]
        for edge in edges
    ]
    rows += [
        [2**63 - 1, -(2**63), day, "AA", None, None, None, "70", None, None]
        for day in (date.min, date.max)
    ]
    ids = [*rng.sample(range(-500, 5_000), len(rows) - 2), -(2**63), 2**63 - 1]
    return [
        (record_id, *values, _START + timedelta(days=rng.randint(-2, 3)))
        for record_id, values in zip(ids, rows)
    ]


def _archived_records() -> list[tuple]:
    """Return weekly deliveries with a null source (one week missing, one tripled), plus a record with a null date."""
    days = [
        date(2018, 1, 1) + timedelta(weeks=week)
        for week in (0, 1, 2, 3, 5, 6, 6, 6)
        for _ in range(20)
    ]
    return [
        (record_id, day, None, None, _START)
        for record_id, day in enumerate([*days, None])
    ]


def _policyholders(rng: Random) -> list[tuple]:
    customer_ids = [
        "70",
        "71",
        "71",
        "72",
        "73",
        "74",
        "76",
        "77",
        "79",
        "80",
        "",
        None,
    ]
    field_choices = (
        customer_ids,
        ["Ann", "Bo", None],
        ["Li", None],
        [30, 30, 41, 0, 999, -(2**31), None],
        [*_PROFESSIONS, None],
    )
    rows = [tuple(rng.choice(values) for values in field_choices) for _ in range(30)]
    return [
        *rows,
        *rows[:5],
        ("81", None, None, None, None),
        *[("73", "Bo", "Li", 2**31 - 1, "Baker")] * 120,
    ]


def _messages(rng: Random) -> list[tuple]:
    midnights = [datetime(2019, 9, day) for day in (17, 18, 18, 24, 25, 26)] + [
        datetime(1970, 1, 1)
    ]
    messages = []
    for message_id in rng.sample(range(-100, 5_000), 500):
        midnight = rng.choice(midnights)
        sent_at = (
            midnight
            + timedelta(minutes=10 * rng.randint(-7, 7))
            + rng.choice([-1, 0, 0, 0, 1]) * _TICK
        )
        text = _random_text(rng) + (" storm" if midnight.day == 25 else "")
        edge_case_texts = [
            None,
            "",
            " ",
            "the my",
            "one\ntwo\r\nthree",
            " ".join(f"w{index}" for index in range(140)),
        ]
        chat_type = _maybe_replace(rng, rng.choice("ca"), [None, "C", "bot", ""])
        chat_id = rng.choice([0, 0, 0, 1, 2, 3, -4, 2**40, message_id])
        messages.append(
            (
                message_id,
                chat_id,
                _maybe_replace(rng, sent_at, [None], 0.05),
                _maybe_replace(rng, text, edge_case_texts),
                chat_type,
            )
        )
    messages.append((5_000, 1, None, "lcaim calim clami laimc crad", "c"))
    # The texts above share one vocabulary, so these messages provide the only other topic.
    messages += [
        (row_id, row_id, None, "dentist crown molar braces filling", "c")
        for row_id in range(5_001, 5_011)
    ]
    messages.append((2**63 - 1, -(2**63), datetime.max, "it's it's \x00", "c"))
    return [*messages, *rng.choices(messages, k=60), *[messages[0]] * 150]


def _stop_word_versions() -> list[tuple]:
    words_by_offset = {
        0: ["claim"],
        30: ["the", "the", "my"],
        50: ["the", ""],
        250: ["late"],
        9_000: ["card"],
    }
    return [
        (_START + timedelta(seconds=offset), word)
        for offset, words in words_by_offset.items()
        for word in words
    ]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Return edge-case rows for every stored table, keyed by table name."""
    rng = Random(seed)

    def random_arrival_time(_: str) -> datetime:
        return _START + timedelta(days=rng.randint(0, 3))

    mixed_files = {
        f"mixed{index}": [_random_mixed_line(rng) for _ in range(25)]
        for index in range(6)
    }
    states = [
        ("AA", "Aland"),
        ("AA", "Aland"),
        ("BB", "Bland"),
        ("BB", "Aland"),
        ("CC", None),
        ("DD", "Dland"),
    ]
    return {
        "extract1_lines": _build_line_rows(
            rng, _random_extract_files(rng, "%Y-%m-%d"), random_arrival_time
        ),
        "extract2_lines": _build_line_rows(
            rng, _random_extract_files(rng, "%d-%m-%Y"), random_arrival_time
        ),
        "cust_state_lines": _build_line_rows(rng, mixed_files, random_arrival_time),
        "chat_lines": _random_chat_lines(rng),
        "insurance_records": _records(rng),
        "archived_records": _archived_records(),
        "policyholders": _policyholders(rng),
        "state_names": [*states, (None, "Nowhere"), ("", "Blank")],
        "chat_messages": _messages(rng),
        "stop_words": [
            ("the",),
            ("the",),
            ("my",),
            ("Refund",),
            ("card ",),
            ("never",),
            ("...",),
        ],
        "stop_word_versions": _stop_word_versions(),
    }
