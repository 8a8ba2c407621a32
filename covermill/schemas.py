"""Schemas for the source files and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Expected header line of every extract file.
EXTRACT_HEADER = "IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan"

RECORD_TEXT_FIELDS = [
    "statecode",
    "sourcename",
    "networkname",
    "networkurl",
    "custnum",
    "marketcoverage",
    "dentalonlyplan",
]
_RECORD_TEXT_TYPES = dict.fromkeys(RECORD_TEXT_FIELDS, _TEXT)

# A record reports a customer's cover in a provider network on one business date.
EXTRACT_RECORD = _build_schema(
    issuerid=_INT, issuerid2=_INT, businessdate=_DATE, **_RECORD_TEXT_TYPES
)
RECORD_FIELDS = EXTRACT_RECORD.fieldNames()
COVER_KEY = ["issuerid", "issuerid2", "custnum"]

CHAT_LINE = _build_schema(chat_id=_INT, chat=_TEXT, chat_type=_TEXT)

# The chat_type values that identify the sender.
BY_CUSTOMER, BY_AGENT = "c", "a"

# One row per line of a source file. line_id increases within a file and is unique within an archive. For text
# files it is the line number.
LINES = _build_schema(line_id=_LONG, file_name=_TEXT, arrived_at=_TIME, raw_line=_TEXT)

STORED_RECORD = _build_schema(
    record_id=_LONG,
    issuerid=_LONG,
    issuerid2=_LONG,
    businessdate=_DATE,
    **_RECORD_TEXT_TYPES,
    loaded_at=_TIME,
)
ARCHIVED_RECORD = _build_schema(
    record_id=_LONG,
    businessdate=_DATE,
    sourcename=_TEXT,
    marketcoverage=_TEXT,
    loaded_at=_TIME,
)
CUSTOMER = _build_schema(
    custnum=_TEXT, firstname=_TEXT, lastname=_TEXT, age=_INT, profession=_TEXT
)
STATE = _build_schema(statecode=_TEXT, statedesc=_TEXT)
CHAT_MESSAGE = _build_schema(
    message_id=_LONG, chat_id=_LONG, sent_at=_TIME, chat=_TEXT, chat_type=_TEXT
)
STOP_WORD = _build_schema(stopword=_TEXT)
STOP_WORD_VERSION = _build_schema(saved_at=_TIME, stopword=_TEXT)

TABLES = {
    "extract1_lines": LINES,
    "extract2_lines": LINES,
    "cust_state_lines": LINES,
    "chat_lines": LINES,
    "insurance_records": STORED_RECORD,
    "archived_records": ARCHIVED_RECORD,
    "policyholders": CUSTOMER,
    "state_names": STATE,
    "chat_messages": CHAT_MESSAGE,
    "stop_words": STOP_WORD,
    "stop_word_versions": STOP_WORD_VERSION,
}
