"""DuckDB SQL equivalents of the chat archive queries, used to compute expected results in tests."""

from __future__ import annotations

from covermill.plans.sql_parts import MESSAGE_TOKENS, REPLY_WAITS

CHAT_TOKEN_ARRAYS = "SELECT message_id, chat_id, string_split(chat, ' ') AS chat_tokens FROM chat_messages"

CHAT_TOKENS_ORDERED = f"""
WITH {MESSAGE_TOKENS}
SELECT row_number() OVER (ORDER BY chat_id, message_id, token_no) AS seq_num, *
FROM (SELECT DISTINCT chat_id, message_id, token_no, token AS chat_splits FROM message_tokens WHERE NOT stopped)
"""

CHAT_KEYWORD_BACKFILL = f"""
WITH {MESSAGE_TOKENS}
SELECT sent_at::DATE AS chat_date, token AS chatkeywords, count(*) AS occurance
FROM message_tokens
WHERE sent_at IS NOT NULL AND NOT stopped
GROUP BY ALL
HAVING count(*) > 1
"""

KEYWORDS_BY_SPEAKER = f"""
WITH {MESSAGE_TOKENS}
SELECT keyword,
       count(*) FILTER (chat_type = 'c') AS customer_count,
       count(*) FILTER (chat_type = 'a') AS agent_count,
       customer_count / count(*) AS customer_share,
       count(DISTINCT chat_id) AS conversations
FROM keywords
WHERE chat_type IN ('c', 'a')
GROUP BY keyword
HAVING count(*) > 1
"""

_NORMALIZED_TOKEN = """translate(regexp_replace(piece, '^[[:punct:] ]+|[[:punct:] ]+$', '', 'g'),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

FOLDED_KEYWORD_COUNTS = rf"""
WITH pieces AS (SELECT unnest(regexp_split_to_array(chat, '[ \t\n\r]')) AS piece FROM chat_messages),
folded AS (SELECT piece, {_NORMALIZED_TOKEN} AS keyword FROM pieces)
SELECT keyword, count(*) AS occurance, count(DISTINCT piece) AS spellings
FROM folded
WHERE keyword <> '' AND keyword NOT IN (SELECT {_NORMALIZED_TOKEN} FROM stop_words AS listed(piece))
GROUP BY keyword
HAVING count(*) > 1
"""

CONVERSATION_TOP_KEYWORDS = f"""
WITH {MESSAGE_TOKENS},
counts AS (
    SELECT chat_id, keyword, count(*) AS occurance, count(*) OVER (PARTITION BY keyword) AS conversations
    FROM keywords
    GROUP BY chat_id, keyword
)
SELECT chat_id,
       row_number() OVER (PARTITION BY chat_id ORDER BY occurance DESC, conversations, keyword)::INTEGER AS seq_num,
       keyword, occurance, conversations
FROM counts
QUALIFY seq_num <= 3
"""

TRENDING_KEYWORDS = f"""
WITH {MESSAGE_TOKENS},
counts AS (
    SELECT sent_at::DATE AS chat_date, keyword, count(*) AS n FROM keywords WHERE sent_at IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT chat_date, keyword, n AS occurance,
           (SELECT sum(n) FROM counts WHERE chat_date = c.chat_date)::BIGINT AS day_total,
           (SELECT coalesce(sum(n), 0) FROM counts
            WHERE keyword = c.keyword AND c.chat_date - chat_date BETWEEN 1 AND 7)::BIGINT AS prior_occurance,
           (SELECT coalesce(sum(n), 0) FROM counts WHERE c.chat_date - chat_date BETWEEN 1 AND 7)::BIGINT AS prior_total
    FROM counts c
)
SELECT * FROM compared
WHERE occurance >= 5 AND prior_total > 0 AND occurance * prior_total >= 2 * prior_occurance * day_total
"""

STOP_WORD_REVIEW = f"""
WITH {MESSAGE_TOKENS},
counts AS (
    SELECT token, count(DISTINCT (message_id, token_no)) AS occurance, count(DISTINCT message_id) AS messages
    FROM message_tokens
    WHERE token <> ''
    GROUP BY token
)
SELECT coalesce(stopword, token) AS word,
       CASE WHEN stopword IS NULL THEN 'candidate' WHEN token IS NULL THEN 'unused' ELSE 'used' END AS status,
       coalesce(occurance, 0) AS occurance, coalesce(messages, 0) AS messages
FROM counts FULL JOIN (SELECT DISTINCT stopword FROM stop_words) ON stopword = token
WHERE stopword IS NOT NULL
   OR messages * 20 >= (SELECT count(DISTINCT message_id) FROM chat_messages WHERE chat IS NOT NULL)
"""

KEYWORD_PHRASES = f"""
WITH {MESSAGE_TOKENS},
pairs AS (
    SELECT chat_id, token AS first_word, lead(token) OVER in_row AS second_word
    FROM message_tokens
    WHERE token <> ''
    WINDOW in_row AS (PARTITION BY row_no ORDER BY token_no)
    QUALIFY NOT stopped AND NOT lead(stopped) OVER in_row
)
SELECT first_word, second_word, count(*) AS occurance, count(DISTINCT chat_id) AS conversations
FROM pairs
GROUP BY first_word, second_word
HAVING count(*) > 1
"""

KEYWORD_COOCCURRENCE = f"""
WITH {MESSAGE_TOKENS},
held AS (
    SELECT message_id, keyword, count(*) OVER (PARTITION BY keyword) AS holders
    FROM keywords
    GROUP BY message_id, keyword
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS messages,
       count(*) * (SELECT count(DISTINCT message_id) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.message_id = b.message_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.holders, b.holders
HAVING count(*) >= 5
"""

_PAGERANK_ITERATIONS = ",".join(f"""
scores{iteration + 1} AS MATERIALIZED (
    SELECT neighbour AS keyword, any_value(even_share) AS even_share,
           0.15 * any_value(even_share) + 0.85 * sum(score * share) AS score
    FROM links JOIN scores{iteration} USING (keyword)
    GROUP BY neighbour
)""" for iteration in range(20))

KEYWORD_CENTRALITY = f"""
WITH {MESSAGE_TOKENS},
pairs AS (SELECT keyword AS a, lead(keyword) OVER (PARTITION BY row_no ORDER BY token_no) AS b FROM keywords),
links AS MATERIALIZED (
    SELECT a AS keyword, b AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
    FROM (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs)
    WHERE a <> b
    GROUP BY a, b
),
scores0 AS MATERIALIZED (
    SELECT keyword, count(*) AS neighbours, 1 / count(*) OVER () AS even_share, even_share AS score
    FROM links
    GROUP BY keyword
),{_PAGERANK_ITERATIONS}
SELECT keyword, neighbours, scores20.score FROM scores0 JOIN scores20 USING (keyword)
"""

REPLY_SERVICE_LEVELS = f"""
WITH {REPLY_WAITS},
daily AS (
    SELECT sent_at::DATE AS chat_date, count(*) AS customer_messages, count(replied_at) AS answered,
           list(ceil(wait_seconds)::BIGINT ORDER BY wait_seconds NULLS LAST) AS waits
    FROM reply_waits
    GROUP BY chat_date
)
SELECT * EXCLUDE (waits), waits[(answered + 1) // 2] AS median_wait, waits[(9 * answered + 9) // 10] AS p90_wait
FROM daily
"""

KEYWORD_TYPOS = f"""
WITH {MESSAGE_TOKENS},
counts AS (
    SELECT token, list_sort(string_split(token, '')) AS letters, count(*) AS n FROM message_tokens GROUP BY token
)
SELECT t.token AS typo, t.n AS typo_count, w.token AS word, w.n AS word_count
FROM counts t JOIN counts w USING (letters), unnest(range(1, length(w.token))) places(p)
WHERE w.n >= 10 * t.n AND regexp_full_match(w.token[p:p + 1], '\\pL\\pL')
  AND t.token = left(w.token, p - 1) || w.token[p + 1] || w.token[p] || w.token[p + 2:]
QUALIFY row_number() OVER (PARTITION BY t.token ORDER BY w.n DESC, w.token) = 1
"""
