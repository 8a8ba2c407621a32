"""Common table expressions for the ``equivalent_sql`` modules.

Those modules provide a DuckDB SQL reference implementation of each named query, written for clarity
rather than scale. The library never runs them; the tests compare every query against its reference SQL.
"""

from __future__ import annotations

TEXT_FIELDS = "statecode, sourcename, networkname, networkurl, custnum, marketcoverage, dentalonlyplan"
RECORD_COLUMNS = f"issuerid, issuerid2, businessdate, {TEXT_FIELDS}"
RUN_TIME = "TIMESTAMP '2019-10-09 06:00:00'"
BUSINESS_DATES = "(DATE '2019-10-01', DATE '2019-10-02')"

PROTOCOL = """CASE WHEN networkurl LIKE 'https%' THEN 'https'
                   WHEN networkurl LIKE 'http%' THEN 'http'
                   ELSE 'noprotocal' END"""
CLEAN_NETWORK_NAME = "regexp_replace(networkname, '[^A-Za-z0-9 ]', '', 'g')"


def as_integer(expr: str) -> str:
    """Return SQL that parses a string expression as a 32-bit integer, or yields null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def as_year_first_date(expr: str) -> str:
    """Return SQL that parses a yyyy-M-d string expression as a date, or yields null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS DATE) END"


def as_day_first_date(expr: str) -> str:
    """Return SQL that parses a dd-MM-yyyy string expression as a date, or yields null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AND {expr} NOT LIKE '%0000'"
    return f"CASE WHEN {matches_format} THEN try_strptime({expr}, '%d-%m-%Y')::DATE END"


def select_text_fields(array_expr: str) -> str:
    """Return a SQL select list that extracts a record's seven text fields from an array of field values."""
    return ", ".join(
        f"{array_expr}[{index}] AS {name}"
        for index, name in enumerate(TEXT_FIELDS.split(", "), start=4)
    )


# CSV_TEXTS splits raw_line into unquoted fields; CSV_CELLS also converts empty fields to null.
CSV_TEXTS = """list_transform(
    regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""
CSV_CELLS = f"list_transform({CSV_TEXTS}, lambda cell: nullif(cell, ''))"

FEED_LINES = """
feed_lines AS (
    SELECT *,
           first_value(raw_line) OVER in_file AS first_line,
           row_number() OVER in_file = 1 AS is_first
    FROM (SELECT 1 AS feed, * FROM extract1_lines UNION ALL SELECT 2, * FROM extract2_lines)
    WINDOW in_file AS (PARTITION BY feed, file_name ORDER BY line_id)
)"""

CHECKED_LINES = f"""{FEED_LINES},
split_lines AS (
    SELECT *, string_split(raw_line, ',') AS f FROM feed_lines WHERE raw_line NOT IN ('', first_line)
),
checked_lines AS (
    SELECT feed, line_id, file_name, arrived_at, raw_line, f,
           {as_integer("f[1]")} AS issuerid,
           {as_integer("f[2]")} AS issuerid2,
           CASE feed WHEN 1 THEN {as_year_first_date("f[3]")} ELSE {as_day_first_date("f[3]")} END AS businessdate,
           {select_text_fields("f")},
           len(f) = 10 OR feed = 2 AND len(f) > 10 AS right_width,
           right_width AND issuerid IS NOT NULL AND issuerid2 IS NOT NULL AND businessdate IS NOT NULL AS is_accepted
    FROM split_lines
),
accepted_lines AS (SELECT * FROM checked_lines WHERE is_accepted)"""

EXTRACT_CELLS = f"""{FEED_LINES},
extract_cells AS (
    SELECT feed, line_id, arrived_at, {CSV_CELLS} AS c
    FROM feed_lines
    WHERE NOT is_first AND NOT regexp_full_match(raw_line, ' *')
),
extract_rows AS (
    SELECT {as_integer("c[1]")} AS issuerid,
           {as_integer("c[2]")} AS issuerid2,
           {as_year_first_date("c[3]")} AS businessdate,
           {select_text_fields("c")}
    FROM extract_cells
)"""

MIXED_CELLS = f"""
mixed_cells AS (
    SELECT *,
           {CSV_CELLS} AS c,
           CASE WHEN regexp_full_match(raw_line, ' *') THEN 'blank'
                WHEN list_count(c[1:5]) = 5 THEN 'customer'
                WHEN coalesce(c[3], c[4], c[5]) IS NULL THEN 'state'
                ELSE 'unrouted' END AS route
    FROM cust_state_lines
),
customer_lines AS (
    SELECT line_id, arrived_at, c[1] AS custnum, c[2] AS firstname, c[3] AS lastname, c[4] AS age, c[5] AS profession
    FROM mixed_cells
    WHERE route = 'customer'
),
state_lines AS (
    SELECT line_id, arrived_at, c[1] AS statecode, c[2] AS statedesc FROM mixed_cells WHERE route = 'state'
)"""

JOINED_RECORDS = f"""
joined_records AS (
    SELECT *, {PROTOCOL} AS protocal
    FROM insurance_records JOIN state_names USING (statecode) JOIN policyholders USING (custnum)
)"""

REPORT_ROW_NUMBER = """row_number() OVER (
    PARTITION BY protocal ORDER BY count(*), statedesc NULLS FIRST, profession NULLS FIRST)::INTEGER"""

# row_no uniquely identifies each row of chat_messages, including duplicates.
MESSAGE_TOKENS = """
message_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM chat_messages),
message_tokens AS (
    SELECT *, token IN (SELECT stopword FROM stop_words) AS stopped
    FROM (SELECT * EXCLUDE (chat),
                 unnest(string_split(chat, ' ')) AS token,
                 generate_subscripts(string_split(chat, ' '), 1)::INTEGER AS token_no
          FROM message_rows)
),
keywords AS (SELECT *, token AS keyword FROM message_tokens WHERE token <> '' AND NOT stopped)"""

DATED_MESSAGES = (
    "dated AS (SELECT DISTINCT * FROM chat_messages WHERE sent_at IS NOT NULL)"
)

REPLY_WAITS = f"""{DATED_MESSAGES},
reply_waits AS (
    SELECT c.message_id, c.chat_id, c.sent_at, min(a.sent_at) AS replied_at,
           (epoch_us(min(a.sent_at)) - epoch_us(c.sent_at)) / 1e6 AS wait_seconds
    FROM dated c
    LEFT JOIN dated a ON a.chat_id = c.chat_id AND a.chat_type = 'a'
                     AND a.sent_at BETWEEN c.sent_at AND c.sent_at + INTERVAL 10 MINUTES
    WHERE c.chat_type = 'c'
    GROUP BY c.message_id, c.chat_id, c.sent_at
)"""

LINE_TOKENS = f"""
parsed_lines AS (
    SELECT *,
           make_timestamp(epoch_us(arrived_at) // 50000000 * 50000000) AS batch_start,
           string_split(rtrim(raw_line, '~'), '~') AS f,
           {as_integer("f[1]")} AS chat_id,
           len(f) >= 3 AND chat_id IS NOT NULL AS is_valid
    FROM chat_lines
),
line_tokens AS (
    SELECT line_id, batch_start, chat_id, f[3] AS chat_type,
           unnest(string_split(f[2], ' ')) AS token,
           generate_subscripts(string_split(f[2], ' '), 1)::INTEGER AS token_no
    FROM parsed_lines
    WHERE is_valid
),
kept_tokens AS (SELECT * FROM line_tokens WHERE token NOT IN (SELECT stopword FROM stop_words))"""
