"""File formats for published datasets. Every format supports a lossless write/read round trip."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

# Escape quotes in quoted fields by doubling them. Spark's defaults would also treat backslash and NUL as escapes.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark's text formats truncate timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Limits the input per task for unsplittable formats. This many rows fill about half of a typical input split.
_ROWS_PER_UNSPLITTABLE_FILE = 500_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its write and read options."""

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    rows_per_file: int = 5_000_000


PARQUET = FileFormat("parquet")
UNCOMPRESSED_PARQUET = FileFormat("parquet", {"compression": "none"})

# A single string column with one value per line. Values must not contain line feeds.
PLAIN_TEXT = FileFormat("text", {"lineSep": "\n"}, {"lineSep": "\n"})

# One JSON object per line, with null fields omitted.
JSON_LINES = FileFormat(
    "json",
    {**_MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"},
    {"mode": "FAILFAST"},
)


def delimited_format(separator: str = "~") -> FileFormat:
    """Return a delimited text format with a header row in every file.

    Nulls are written as empty fields and empty strings as ``""``. Values containing the separator, a quote
    or a line break are quoted, with embedded quotes doubled. Quoted values may span lines, so each
    file is read by a single task and writers limit the file size accordingly.
    """
    common_options = {
        **CSV_OPTIONS,
        "sep": separator,
        "header": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    # Spark reads an empty field as nullValue and nullValue as null. The default would also turn quoted
    # empty strings into nulls, so use a random sentinel that does not occur in the data.
    read_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return FileFormat(
        "csv",
        {**common_options, **_MICROSECOND_TIMESTAMP_OPTIONS},
        {**common_options, **read_options},
        _ROWS_PER_UNSPLITTABLE_FILE,
    )
