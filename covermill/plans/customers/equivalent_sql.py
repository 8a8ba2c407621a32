"""DuckDB SQL equivalents of the customer queries, used to compute expected results in tests."""

from __future__ import annotations

from covermill.plans.sql_parts import MIXED_CELLS, as_integer

_FIELD_COUNTS = """
widths AS (
    SELECT line_id,
           string_split(rtrim(raw_line, ','), ',') AS f,
           CASE WHEN regexp_full_match(raw_line, ',+') THEN 0 ELSE len(f) END::INTEGER AS field_count,
           CASE field_count WHEN 5 THEN 'customer' WHEN 2 THEN 'state' ELSE 'unrouted' END AS route
    FROM cust_state_lines
)"""

MIXED_ROUTE_BY_WIDTH = f"""
WITH {_FIELD_COUNTS}
SELECT line_id, field_count, route,
       f[1] AS custnum, f[2] AS firstname, f[3] AS lastname, f[4] AS age, f[5] AS profession
FROM widths WHERE route = 'customer'
UNION ALL BY NAME
SELECT line_id, field_count, route, f[1] AS statecode, f[2] AS statedesc FROM widths WHERE route = 'state'
UNION ALL BY NAME
SELECT line_id, field_count, route FROM widths WHERE route = 'unrouted'
"""

MIXED_ROUTE_BY_NULLS = f"""
WITH {MIXED_CELLS}
SELECT line_id, route, c[1] AS cell1, c[2] AS cell2, c[3] AS cell3, c[4] AS cell4, c[5] AS cell5
FROM mixed_cells
WHERE route <> 'blank'
"""

MIXED_ROUTE_COMPARISON = f"""
WITH {MIXED_CELLS}, {_FIELD_COUNTS}
SELECT line_id, raw_line, widths.route AS by_width, replace(mixed_cells.route, 'blank', 'unrouted') AS by_nulls
FROM mixed_cells JOIN widths USING (line_id)
WHERE by_width <> by_nulls
"""

CUSTOMER_UPSERT = f"""
WITH {MIXED_CELLS},
starting AS (
    SELECT * FROM policyholders
    WHERE custnum IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY custnum
        ORDER BY age DESC NULLS LAST, profession NULLS LAST, lastname NULLS LAST, firstname NULLS LAST) = 1
),
changes AS (
    SELECT custnum, firstname, lastname, {as_integer("age")} AS age, profession FROM customer_lines
    QUALIFY row_number() OVER (PARTITION BY custnum ORDER BY arrived_at DESC, line_id DESC) = 1
),
effective AS (SELECT * FROM changes EXCEPT SELECT * FROM starting)
SELECT *, CASE WHEN custnum IN (SELECT custnum FROM starting) THEN 'updated' ELSE 'inserted' END AS outcome
FROM effective
UNION ALL
SELECT *, 'unchanged' FROM starting WHERE custnum NOT IN (SELECT custnum FROM effective)
"""

CUSTOMER_HISTORY = f"""
WITH {MIXED_CELLS},
kept AS (
    SELECT * FROM customer_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY custnum, arrived_at)
),
starts AS (
    SELECT * FROM kept
    WINDOW in_order AS (PARTITION BY custnum ORDER BY arrived_at)
    QUALIFY age IS DISTINCT FROM lag(age) OVER in_order OR profession IS DISTINCT FROM lag(profession) OVER in_order
)
SELECT custnum, (row_number() OVER in_order)::INTEGER AS version_no, age, profession,
       arrived_at AS valid_from, lead(arrived_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY custnum ORDER BY arrived_at)
"""

UNKNOWN_CUSTOMER_NUMBERS = """
WITH unknown AS (
    SELECT custnum, count(*) AS records, min(businessdate) AS first_date, max(businessdate) AS last_date
    FROM insurance_records ANTI JOIN policyholders USING (custnum)
    WHERE custnum IS NOT NULL
    GROUP BY custnum
)
SELECT *,
       (SELECT min(p.custnum) FROM policyholders p WHERE p.custnum = ltrim(trim(u.custnum, ' '), '0')) AS padded_match
FROM unknown u
"""

CUSTOMERS_WITHOUT_RECORDS = """
SELECT custnum, count(record_id) AS records, max(businessdate) AS last_date
FROM (SELECT DISTINCT custnum FROM policyholders WHERE custnum IS NOT NULL)
LEFT JOIN insurance_records USING (custnum)
GROUP BY custnum
HAVING count(*) FILTER (businessdate >= DATE '2019-07-01') = 0
"""

CONFLICTING_CUSTOMERS = """
WITH repeated AS (
    SELECT custnum, count(*) AS listings, count(DISTINCT (firstname, lastname, age, profession)) AS variants
    FROM policyholders
    WHERE custnum IS NOT NULL
    GROUP BY custnum
    HAVING count(*) > 1
)
SELECT custnum, listings, variants, count(record_id) AS records, count(record_id) * (listings - 1) AS surplus_rows
FROM repeated LEFT JOIN insurance_records USING (custnum)
GROUP BY custnum, listings, variants
"""

STATE_LIST_CHANGES = f"""
WITH {MIXED_CELLS},
codes AS (
    SELECT statecode FROM state_names
    UNION SELECT statecode FROM state_lines
    UNION SELECT statecode FROM insurance_records
),
compared AS (
    SELECT statecode,
           (SELECT list(statedesc ORDER BY statedesc NULLS LAST) FROM state_names
            WHERE statecode = c.statecode) AS old_names,
           (SELECT list(statedesc ORDER BY arrived_at DESC, line_id DESC) FROM state_lines
            WHERE statecode = c.statecode) AS new_names,
           (SELECT count(*) FROM insurance_records WHERE statecode = c.statecode) AS records
    FROM codes c
    WHERE statecode IS NOT NULL
)
SELECT statecode,
       CASE WHEN old_names IS NULL AND new_names IS NULL THEN 'unlisted'
            WHEN old_names IS NULL THEN 'new'
            WHEN new_names IS NULL THEN 'not_delivered'
            WHEN old_names[1] IS DISTINCT FROM new_names[1] THEN 'renamed'
            ELSE 'same' END AS status,
       old_names[1] AS stored_name, new_names[1] AS delivered_name, records
FROM compared
"""

RECORD_KEY_REPAIRS = """
WITH tried AS (
    SELECT record_id, statecode, custnum,
           CASE WHEN NOT EXISTS (FROM state_names WHERE statecode = r.statecode)
                THEN (SELECT min(statecode) FROM state_names WHERE statecode = upper(trim(r.statecode, ' ')))
           END AS repaired_statecode,
           CASE WHEN NOT EXISTS (FROM policyholders WHERE custnum = r.custnum)
                THEN (SELECT min(custnum) FROM policyholders WHERE custnum = ltrim(trim(r.custnum, ' '), '0'))
           END AS repaired_custnum
    FROM insurance_records r
)
SELECT * FROM tried WHERE coalesce(repaired_statecode, repaired_custnum) IS NOT NULL
"""

LAPSED_CUSTOMER_PURGE = """
WITH reported AS (SELECT custnum, count(*) AS n, max(businessdate) AS last_date FROM insurance_records GROUP BY 1),
listed AS (SELECT custnum, count(*) AS n FROM policyholders GROUP BY 1)
SELECT coalesce(r.custnum, l.custnum) AS custnum,
       (r.custnum IS NOT NULL AND last_date < DATE '2019-07-01') IS TRUE AS purged,
       coalesce(r.n, 0) AS records_before, if(purged, 0, records_before) AS records_after,
       coalesce(l.n, 0) AS listings_before, if(purged, 0, listings_before) AS listings_after
FROM reported r FULL JOIN listed l ON r.custnum IS NOT DISTINCT FROM l.custnum
"""
