"""Batch equivalents of the streaming queries in DuckDB SQL, used by the tests to verify final results."""

from __future__ import annotations

from covermill.plans.sql_parts import (
    CHECKED_LINES,
    DATED_MESSAGES,
    JOINED_RECORDS,
    LINE_TOKENS,
    MESSAGE_TOKENS,
    REPLY_WAITS,
    REPORT_ROW_NUMBER,
)

CHAT_KEYWORDS_LATEST_BATCH = f"""
WITH {LINE_TOKENS}
SELECT token AS chatkeywords, count(*) AS occurance
FROM kept_tokens
WHERE batch_start = (SELECT max(batch_start) FROM parsed_lines WHERE is_valid)
GROUP BY token
HAVING count(*) > 1
"""

CHAT_KEYWORDS_PER_BATCH = f"""
WITH {LINE_TOKENS}
SELECT batch_start, token AS chatkeywords, count(*) AS occurance FROM kept_tokens GROUP BY ALL HAVING count(*) > 1
"""

STREAM_CUSTOMER_KEYWORDS = f"""
WITH {LINE_TOKENS}
SELECT batch_start, token AS chatkeywords, count(*) AS occurance
FROM kept_tokens
WHERE chat_type = 'c'
GROUP BY ALL
HAVING count(*) > 1
"""

STREAM_STOP_LIST_REFRESH = f"""
WITH {LINE_TOKENS},
dated_tokens AS (
    SELECT *,
           (SELECT max(saved_at) FROM stop_word_versions
            WHERE saved_at < batch_start + INTERVAL 50 SECONDS) AS in_force
    FROM line_tokens
)
SELECT batch_start, token AS chatkeywords, count(*) AS occurance
FROM dated_tokens ANTI JOIN stop_word_versions ON saved_at = in_force AND stopword = token
GROUP BY ALL
HAVING count(*) > 1
"""

STREAM_BATCH_AUDIT = f"""
WITH {LINE_TOKENS},
token_counts AS (
    SELECT line_id, count(*) AS made, count(*) FILTER (token IN (SELECT stopword FROM stop_words)) AS stopped
    FROM line_tokens
    GROUP BY line_id
)
SELECT batch_start, count(DISTINCT file_name) AS file_count, count(*) AS line_count,
       count(*) FILTER (NOT is_valid) AS rejected_lines,
       coalesce(sum(made), 0)::BIGINT AS tokens, coalesce(sum(stopped), 0)::BIGINT AS stopped_tokens
FROM parsed_lines LEFT JOIN token_counts USING (line_id)
GROUP BY batch_start
"""

CHAT_KEYWORD_TOTALS_RESTART = f"""
WITH {LINE_TOKENS}
SELECT token AS chatkeywords, count(*) AS occurance FROM kept_tokens GROUP BY token HAVING count(*) > 1
"""

STREAM_CHAT_QUARANTINE = f"""
WITH {LINE_TOKENS}
SELECT line_id, file_name, raw_line, CASE WHEN len(f) < 3 THEN 'bad_arity' ELSE 'bad_type' END AS reason
FROM parsed_lines
WHERE NOT is_valid
"""

STREAM_CHAT_TOKENS = f"WITH {LINE_TOKENS} SELECT line_id, token_no, chat_id, token AS chat_splits FROM kept_tokens"

STREAM_CHAT_DEDUP = "SELECT DISTINCT * FROM chat_messages"

STREAM_SLIDING_KEYWORDS = f"""
WITH {MESSAGE_TOKENS},
windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, keyword
    FROM keywords
    WHERE sent_at IS NOT NULL
)
SELECT window_start, keyword, count(*) AS occurance FROM windowed GROUP BY ALL HAVING count(*) > 1
"""

STREAM_CHAT_SESSIONS = f"""
WITH {DATED_MESSAGES},
marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY chat_id ORDER BY sent_at) + INTERVAL 30 MINUTES AS after_gap
    FROM dated
),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY chat_id ORDER BY sent_at) AS gaps FROM marked)
SELECT chat_id, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(*) AS messages, count(*) FILTER (chat_type = 'c') AS customer_messages
FROM numbered
GROUP BY chat_id, gaps
"""

STREAM_REPLY_WAIT = f"WITH {REPLY_WAITS} SELECT * FROM reply_waits"

STREAM_AGE_REPORT = f"""
WITH {JOINED_RECORDS}
SELECT {REPORT_ROW_NUMBER} AS seq_num, avg(age) AS avgage, count(*) AS countage, statedesc, protocal, profession
FROM joined_records
GROUP BY statedesc, protocal, profession
"""

EXTRACT_INCREMENTAL_LOAD = f"""
WITH {CHECKED_LINES}
SELECT feed, file_name, businessdate, count(*) AS records FROM accepted_lines GROUP BY ALL
"""
