"""A sample delivery of text files, small enough to compute the expected results by hand.

All records, names and chats are synthetic, and some lines are intentionally malformed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from covermill.schemas import EXTRACT_HEADER
from tests.helpers import write_text_file

FIRST = date(2019, 10, 1)
SECOND = date(2019, 10, 2)
RUN_TIME = datetime(2019, 10, 3, 5, 30)

EXTRACT1 = [
    EXTRACT_HEADER,
    "11,11,2019-10-01,AA,PORTAL,Birch Dental,http://a.example,701,,Yes",
    "11,11,2019-10-01,AA,PORTAL,Birch Dental,http://a.example,701,,Yes",
    "",
    "2,20,2019-10-02,BB,PORTAL,Cut Short",
    EXTRACT_HEADER,
    "12,012,2019-10-2,BB,DIRECT,Oak-Net #1,https://b.example,702,Individual,No",
    "13,13,2019-10-01,AA,DIRECT,Elm_3,ftp://c.example,703,Small Group,No,",
]
EXTRACT2 = [
    EXTRACT_HEADER,
    "5,50,02-10-2019,BB,PORTAL,Ash (A),http://d.example,701,Individual,No,extra",
    ",51,02-10-2019,BB,PORTAL,Ash B,http://e.example,702,Individual,No",
    "12,12,02-10-2019,BB,DIRECT,Oak-Net #1,https://b.example,702,Individual,No",
]
MIXED = [
    "AA,Aland",
    "701,Ann,Li,55,Pilot",
    "702,Bo,Ek,30,",
    "BB,Bland",
    "703,Cy,Oz,34,Baker",
]
CHATS = [
    "1~hi my claim claim is late~c",
    "2~hello the claim is open~a",
    "x~hi~c",
    "4~hi~",
]
STOP_WORDS = ["hi", "the", "is", "my"]

# The distinct records that pass validation during cleaning.
BIRCH_RECORD = (
    11,
    11,
    FIRST,
    "AA",
    "PORTAL",
    "Birch Dental",
    "http://a.example",
    "701",
    "",
    "Yes",
)
OAK_RECORD = (
    12,
    12,
    SECOND,
    "BB",
    "DIRECT",
    "Oak-Net #1",
    "https://b.example",
    "702",
    "Individual",
    "No",
)
ASH_RECORD = (
    5,
    50,
    SECOND,
    "BB",
    "PORTAL",
    "Ash (A)",
    "http://d.example",
    "701",
    "Individual",
    "No",
)

EXPECTED_REPORT = [
    (1, 55.0, 1, "Bland", "http", "Pilot"),
    (2, 55.0, 2, "Aland", "http", "Pilot"),
    (1, 34.0, 1, "Aland", "noprotocal", "Baker"),
]


@dataclass(frozen=True)
class Delivery:
    extracts: dict[int, str]
    mixed: str
    chats: str
    stop_words: str


def write_delivery(base_dir: Path) -> Delivery:
    for name, lines in {
        "extract1": EXTRACT1,
        "extract2": EXTRACT2,
        "mixed": MIXED,
        "chats": CHATS,
    }.items():
        write_text_file(base_dir / name / "first.txt", lines)
    extract_paths = {1: f"{base_dir}/extract1", 2: f"{base_dir}/extract2"}
    return Delivery(
        extract_paths,
        f"{base_dir}/mixed",
        f"{base_dir}/chats",
        write_text_file(base_dir / "stop_words", STOP_WORDS),
    )
