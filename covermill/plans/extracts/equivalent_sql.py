"""DuckDB SQL equivalents of the queries on delivered extracts, used to verify them in tests."""

from __future__ import annotations

from covermill.plans.sql_parts import (
    CHECKED_LINES,
    CLEAN_NETWORK_NAME,
    CSV_TEXTS,
    EXTRACT_CELLS,
    FEED_LINES,
    RUN_TIME,
    RECORD_COLUMNS,
    as_day_first_date,
    as_integer,
    as_year_first_date,
    select_text_fields,
)
from covermill.schemas import EXTRACT_HEADER

EXTRACT_CLEAN_MERGE = (
    f"WITH {CHECKED_LINES} SELECT {RECORD_COLUMNS} FROM accepted_lines"
)

INSURANCE_CURATE_PUBLISH = f"""
WITH {EXTRACT_CELLS}
SELECT issuerid, issuerid2, issuerid || ' ' || issuerid2 AS issueridcomposite, businessdate,
       statecode AS stcd, sourcename AS srcnm, {CLEAN_NETWORK_NAME} AS networkname, networkurl,
       custnum, marketcoverage, {RUN_TIME}::DATE AS sysdt, {RUN_TIME} AS systs
FROM extract_rows
WHERE COLUMNS(* EXCLUDE (dentalonlyplan)) IS NOT NULL
"""

EXTRACT_STAGE_AUDIT = f"""
WITH {CHECKED_LINES}
SELECT number AS feed,
       (SELECT count(*) FROM feed_lines WHERE feed = number) AS total_lines,
       (SELECT count(*) FROM feed_lines WHERE feed = number AND raw_line <> first_line) AS after_header,
       (SELECT count(*) FROM checked_lines WHERE feed = number) AS non_empty,
       (SELECT count(*) FROM checked_lines WHERE feed = number AND is_accepted) AS accepted,
       (SELECT count(*) FROM checked_lines WHERE feed = number AND NOT is_accepted) AS rejected
FROM (VALUES (1), (2)) AS feeds(number)
"""

EXTRACT_QUARANTINE = f"""
WITH {CHECKED_LINES}
SELECT feed, line_id, file_name, raw_line,
       CASE WHEN feed = 2 AND f[1] = '' THEN 'missing_key'
            WHEN NOT right_width THEN 'bad_arity'
            ELSE 'bad_type' END AS reason,
       CASE WHEN reason <> 'bad_type' THEN NULL
            WHEN issuerid IS NULL THEN 1
            WHEN issuerid2 IS NULL THEN 2
            ELSE 3 END AS bad_field
FROM checked_lines
WHERE NOT is_accepted
"""

EXTRACT_STRICT_CHECK = f"""
WITH {CHECKED_LINES},
passing AS (SELECT * FROM checked_lines WHERE CASE feed WHEN 1 THEN len(f) = 10 ELSE f[1] <> '' END)
SELECT feed, file_name,
       count(line_id) AS passed_lines,
       count(*) FILTER (NOT is_accepted) AS fatal_lines,
       min(line_id) FILTER (NOT is_accepted) AS first_fatal_line_id,
       fatal_lines = 0 AS loadable
FROM (SELECT DISTINCT feed, file_name FROM feed_lines) LEFT JOIN passing USING (feed, file_name)
GROUP BY feed, file_name
"""

EXTRACT_HEADER_CHECK = f"""
WITH {FEED_LINES}
SELECT feed, file_name, first_line,
       CASE WHEN first_line = '{EXTRACT_HEADER}' THEN 'ok'
            WHEN regexp_full_match(first_line, '[ -~]*') AND lower(first_line) = lower('{EXTRACT_HEADER}')
                THEN 'other_case'
            ELSE 'unexpected' END AS status,
       count(*) FILTER (raw_line = first_line AND NOT is_first) AS later_copies,
       count(*) FILTER (raw_line NOT IN ('', first_line)) AS data_lines
FROM feed_lines
GROUP BY feed, file_name, first_line
"""

EXTRACT_FIELD_COUNT_PROFILE = f"""
WITH {CHECKED_LINES}
SELECT feed, file_name, len(f)::INTEGER AS field_count, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, file_name) AS share,
       min(line_id) AS first_line_id
FROM split_lines
GROUP BY feed, file_name, field_count
"""

EXTRACT_LENIENT_LOAD = f"""
WITH {EXTRACT_CELLS}
SELECT feed, line_id,
       {as_integer("c[1]")} AS issuerid,
       {as_integer("c[2]")} AS issuerid2,
       CASE feed WHEN 1 THEN {as_year_first_date("c[3]")} ELSE {as_day_first_date("c[3]")} END AS businessdate,
       {select_text_fields("c")},
       (c[1] IS NOT NULL AND issuerid IS NULL)::INTEGER
           + (c[2] IS NOT NULL AND issuerid2 IS NULL)::INTEGER
           + (c[3] IS NOT NULL AND businessdate IS NULL)::INTEGER AS bad_cells
FROM extract_cells
"""

EXTRACT_MERGE_DISTINCT = f"""
WITH {CHECKED_LINES}
SELECT {RECORD_COLUMNS}, count(*) FILTER (feed = 1) AS copies1, count(*) FILTER (feed = 2) AS copies2
FROM accepted_lines
GROUP BY ALL
"""

EXTRACT_RECONCILIATION = f"""
WITH {CHECKED_LINES},
senders AS (SELECT {RECORD_COLUMNS}, min(feed) AS lowest, max(feed) AS highest FROM accepted_lines GROUP BY ALL)
SELECT businessdate,
       count(*) FILTER (lowest <> highest) AS in_both,
       count(*) FILTER (highest = 1) AS only_in_1,
       count(*) FILTER (lowest = 2) AS only_in_2
FROM senders
GROUP BY businessdate
"""

REDELIVERED_FILES = f"""
WITH {FEED_LINES},
files AS (
    SELECT feed, file_name, list(raw_line ORDER BY line_id) AS content, min(arrived_at) AS arrived_at
    FROM feed_lines
    GROUP BY feed, file_name
)
SELECT feed, file_name, len(content) AS line_count,
       first_value(file_name) OVER (PARTITION BY feed, content ORDER BY arrived_at, file_name) AS original_file,
       original_file <> file_name AS redelivered
FROM files
"""

QUARANTINE_REPLAY = f"""
WITH {CHECKED_LINES},
retried AS (SELECT line_id, {CSV_TEXTS} AS c FROM checked_lines WHERE feed = 1 AND NOT is_accepted)
SELECT line_id,
       {as_integer("trim(c[1], ' ')")} AS issuerid,
       {as_integer("trim(c[2], ' ')")} AS issuerid2,
       coalesce({as_year_first_date("c[3]")}, {as_day_first_date("c[3]")}) AS businessdate,
       {select_text_fields("c")}
FROM retried
WHERE len(c) >= 10 AND list_filter(c[11:], lambda cell: cell <> '') = []
  AND issuerid IS NOT NULL AND issuerid2 IS NOT NULL AND businessdate IS NOT NULL
"""

EXTRACT_REJECT_HANDBACK = f"SELECT feed, reason, raw_line FROM ({EXTRACT_QUARANTINE})"

EXTRACT_UNKNOWN_KEYS = f"""
WITH {CHECKED_LINES}
SELECT feed, file_name, count(*) AS records,
       count(*) FILTER (NOT EXISTS (FROM state_names WHERE statecode = a.statecode)) AS unknown_state,
       count(*) FILTER (NOT EXISTS (FROM policyholders WHERE custnum = a.custnum)) AS unknown_customer
FROM accepted_lines a
GROUP BY feed, file_name
"""

EXTRACT_OVERLAP = f"""
WITH {CHECKED_LINES},
copies AS (
    SELECT *, row_number() OVER (PARTITION BY {RECORD_COLUMNS} ORDER BY arrived_at, feed, file_name) AS copy_no
    FROM accepted_lines
)
SELECT feed, file_name, count(*) AS records, count(*) FILTER (copy_no = 1) AS new_records,
       count(*) FILTER (copy_no > 1) / count(*) AS repeated_share
FROM copies
GROUP BY feed, file_name
"""
