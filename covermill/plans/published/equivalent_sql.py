"""DuckDB SQL equivalents of the queries on published tables, used to compute expected results in tests."""

from __future__ import annotations

from covermill.plans.extracts.equivalent_sql import INSURANCE_CURATE_PUBLISH
from covermill.plans.sql_parts import (
    CLEAN_NETWORK_NAME,
    EXTRACT_CELLS,
    LINE_TOKENS,
    MIXED_CELLS,
)

PUBLISHED_SQL_QUERY = f"""
WITH {EXTRACT_CELLS}, {MIXED_CELLS}
SELECT statedesc, {CLEAN_NETWORK_NAME} AS cleannetworkname,
       count(*) AS joined_rows, count(DISTINCT custnum) AS customers
FROM extract_rows JOIN state_lines USING (statecode) JOIN customer_lines USING (custnum)
GROUP BY ALL
"""

PUBLISHED_TABLE_CATALOG = f"""
WITH {LINE_TOKENS}
SELECT 'custdb.dfhivetbl' AS table_name, count(*) AS row_count, count(DISTINCT issuerid) AS distinct_ids
FROM ({INSURANCE_CURATE_PUBLISH})
UNION ALL
SELECT 'custdb.joindfhive', count(*), count(DISTINCT chat_id)
FROM kept_tokens
WHERE batch_start = (SELECT max(batch_start) FROM parsed_lines WHERE is_valid)
"""
