"""DuckDB SQL equivalents of the enrichment queries and age reports, used to verify them in tests."""

from __future__ import annotations

from covermill.plans.sql_parts import (
    CLEAN_NETWORK_NAME,
    EXTRACT_CELLS,
    JOINED_RECORDS,
    MIXED_CELLS,
    PROTOCOL,
    REPORT_ROW_NUMBER,
    RUN_TIME,
)

INSURANCE_ENRICH_STORE = f"""
WITH {EXTRACT_CELLS}, {MIXED_CELLS}
SELECT issuerid, issuerid2, issuerid || ' ' || issuerid2 AS issueridcomposite,
       month(businessdate)::INTEGER AS mth, year(businessdate)::INTEGER AS yr,
       statecode AS stcd, sourcename AS srcnm, networkname, {CLEAN_NETWORK_NAME} AS cleannetworkname,
       networkurl, {PROTOCOL} AS protocal, custnum, marketcoverage,
       {RUN_TIME}::DATE AS curdt, {RUN_TIME} AS curts, statedesc, age, profession
FROM extract_rows JOIN state_lines USING (statecode) JOIN customer_lines USING (custnum)
"""

AGE_PROFESSION_REPORT = f"""
SELECT {REPORT_ROW_NUMBER} AS seq_num,
       avg(CASE WHEN regexp_full_match(age, ' *[+-]?[0-9.]+ *') THEN TRY_CAST(age AS DOUBLE) END) AS avgage,
       count(*) AS countage, statedesc, protocal, profession
FROM ({INSURANCE_ENRICH_STORE})
GROUP BY statedesc, protocal, profession
"""

ENRICH_KEEP_UNMATCHED = """
SELECT record_id, r.statecode, r.custnum, statedesc, age, profession,
       s.statecode IS NOT NULL AS state_found, p.custnum IS NOT NULL AS customer_found
FROM insurance_records r
LEFT JOIN state_names s ON s.statecode = r.statecode
LEFT JOIN policyholders p ON p.custnum = r.custnum
"""

ENRICH_AS_OF_DELIVERY = f"""
WITH {EXTRACT_CELLS}, {MIXED_CELLS}
SELECT e.line_id, e.c[8] AS custnum, age, profession, k.arrived_at AS known_since
FROM extract_cells e LEFT JOIN customer_lines k ON k.custnum = e.c[8] AND k.arrived_at <= e.arrived_at
WHERE feed = 1
QUALIFY row_number() OVER (PARTITION BY e.line_id ORDER BY k.arrived_at DESC, k.line_id DESC) = 1
"""

ENRICH_LOSS_AUDIT = """
WITH matches AS (
    SELECT sourcename,
           (SELECT count(*) FROM state_names WHERE statecode = r.statecode) AS s,
           (SELECT count(*) FROM policyholders WHERE custnum = r.custnum) AS c
    FROM insurance_records r
)
SELECT sourcename, count(*) AS records,
       count(*) FILTER (s = 0) AS no_state,
       count(*) FILTER (c = 0) AS no_customer,
       count(*) FILTER (s = 0 OR c = 0) AS lost,
       count(*) FILTER (s * c > 1) AS multiplied,
       sum(s * c)::BIGINT AS joined_rows
FROM matches
GROUP BY sourcename
"""

AGE_REPORT_SUBTOTALS = f"""
WITH {JOINED_RECORDS}
SELECT (3 - grouping(statedesc) - grouping(protocal) - grouping(profession))::INTEGER AS depth,
       statedesc, protocal, profession, avg(age) AS avgage, count(*) AS countage
FROM joined_records
GROUP BY ROLLUP (statedesc, protocal, profession)
HAVING count(*) > 0
"""

APPROX_AGE_QUANTILES = f"""
WITH {JOINED_RECORDS},
groups AS (
    SELECT statedesc, protocal, count(*) AS n, list(age ORDER BY age) AS ages
    FROM joined_records
    WHERE age IS NOT NULL
    GROUP BY statedesc, protocal
)
SELECT statedesc, protocal, n AS countage,
       ages[(n + 3) // 4] AS age_p25, ages[(n + 1) // 2] AS age_p50, ages[(3 * n + 3) // 4] AS age_p75
FROM groups
"""

TOP_PROFESSIONS_PER_STATE = f"""
WITH {JOINED_RECORDS}
SELECT statedesc, marketcoverage,
       row_number() OVER (
           PARTITION BY statedesc, marketcoverage ORDER BY count(DISTINCT custnum) DESC, profession
       )::INTEGER AS seq_num,
       profession, count(DISTINCT custnum) AS customers
FROM joined_records
WHERE profession IS NOT NULL
GROUP BY statedesc, marketcoverage, profession
QUALIFY seq_num <= 3
"""
