"""DuckDB SQL equivalents of the queries on stored records, used to compute expected results in tests."""

from __future__ import annotations

from covermill.plans.sql_parts import (
    BUSINESS_DATES,
    CHECKED_LINES,
    CLEAN_NETWORK_NAME,
    PROTOCOL,
    RECORD_COLUMNS,
    TEXT_FIELDS,
)

_DELIVERED = f"""{CHECKED_LINES},
delivered AS (
    SELECT feed, line_id, issuerid::BIGINT AS issuerid, issuerid2::BIGINT AS issuerid2, businessdate,
           {", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_FIELDS.split(", "))}
    FROM accepted_lines
)"""

DUPLICATE_AUDIT = f"""
SELECT businessdate, count(*) AS records, count(*) FILTER (copy_no = 1) AS distinct_records,
       count(*) FILTER (copy_no > 1) AS duplicates, max(copy_no) AS max_copies
FROM (SELECT businessdate, row_number() OVER (PARTITION BY {RECORD_COLUMNS}) AS copy_no FROM insurance_records)
GROUP BY businessdate
"""

RECORD_DEDUP = f"""
SELECT *, count(*) OVER (PARTITION BY {RECORD_COLUMNS}) AS copies
FROM insurance_records
QUALIFY row_number() OVER (PARTITION BY {RECORD_COLUMNS} ORDER BY loaded_at, record_id) = 1
"""

_REQUIRED_FIELDS = RECORD_COLUMNS.removesuffix(", dentalonlyplan").split(", ")
_NULLS_IN_RECORD = " + ".join(f"({name} IS NULL)::INTEGER" for name in _REQUIRED_FIELDS)

NULL_DROP_AUDIT = "UNION ALL".join(f"""
SELECT '{name}' AS field_name,
       count(*) FILTER ({name} IS NULL) AS null_records,
       count(*) FILTER ({name} IS NULL AND {_NULLS_IN_RECORD} = 1) AS sole_cause,
       count(*) AS records_before,
       count(*) FILTER ({_NULLS_IN_RECORD} = 0) AS records_after
FROM insurance_records
""" for name in _REQUIRED_FIELDS)

LATE_RECORD_AUDIT = """
WITH delays AS (
    SELECT sourcename, year(businessdate)::INTEGER AS yr, month(businessdate)::INTEGER AS mth,
           (loaded_at::DATE - businessdate)::INTEGER AS delay
    FROM insurance_records
    WHERE businessdate IS NOT NULL
)
SELECT sourcename, yr, mth, count(*) AS records, count(*) FILTER (delay > 1) AS late_records,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM delays
GROUP BY sourcename, yr, mth
"""

LATEST_RECORDS_PREVIEW = """
SELECT row_number() OVER (ORDER BY businessdate DESC NULLS LAST, loaded_at DESC, record_id)::INTEGER AS seq_num, *
FROM insurance_records
QUALIFY seq_num <= 500
"""

MONTHLY_STATE_VOLUME = """
WITH months AS (
    SELECT statecode, date_trunc('month', businessdate) AS first_day,
           count(*) AS records, count(DISTINCT custnum) AS customers
    FROM insurance_records
    WHERE businessdate IS NOT NULL AND statecode IS NOT NULL
    GROUP BY ALL
)
SELECT m.statecode, year(m.first_day)::INTEGER AS yr, month(m.first_day)::INTEGER AS mth, m.records, m.customers,
       coalesce(sum(e.records) FILTER (e.first_day = m.first_day - INTERVAL 1 MONTH), 0)::BIGINT AS previous_records,
       (sum(e.records) FILTER (year(e.first_day) = year(m.first_day)))::BIGINT AS year_to_date
FROM months m JOIN months e ON e.statecode = m.statecode AND e.first_day <= m.first_day
GROUP BY m.statecode, m.first_day, m.records, m.customers
"""

SLICE_DAY_CHANGES = f"""
WITH covers AS (
    SELECT issuerid, issuerid2, custnum, businessdate, record_id, [{TEXT_FIELDS}] AS details
    FROM insurance_records
    WHERE issuerid IS NOT NULL AND issuerid2 IS NOT NULL AND custnum IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY issuerid, issuerid2, custnum, businessdate)
)
SELECT issuerid, issuerid2, custnum,
       CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.record_id AS old_record_id, n.record_id AS new_record_id
FROM (SELECT * FROM covers WHERE businessdate = DATE '2019-10-01') o
FULL JOIN (SELECT * FROM covers WHERE businessdate = DATE '2019-10-02') n USING (issuerid, issuerid2, custnum)
WHERE o.details IS DISTINCT FROM n.details
"""

RECORDS_JSON_EXPORT = "SELECT * FROM insurance_records"

RECORDS_DELIMITED_EXPORT = f"SELECT record_id, {RECORD_COLUMNS} FROM insurance_records"

BUSINESS_DATE_SLICES = f"SELECT record_id, {RECORD_COLUMNS} FROM insurance_records WHERE businessdate IN {BUSINESS_DATES}"

CURRENT_COVER_UPSERT = f"""
WITH {_DELIVERED},
candidates AS (
    SELECT {RECORD_COLUMNS}, false AS is_change, record_id AS id FROM insurance_records
    UNION ALL
    SELECT {RECORD_COLUMNS}, true, line_id FROM delivered WHERE feed = 1
)
SELECT {RECORD_COLUMNS},
       CASE WHEN NOT is_change THEN 'kept'
            WHEN bool_and(is_change) OVER (PARTITION BY issuerid, issuerid2, custnum) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM candidates
WHERE issuerid IS NOT NULL AND issuerid2 IS NOT NULL AND custnum IS NOT NULL AND businessdate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY issuerid, issuerid2, custnum ORDER BY businessdate DESC, is_change DESC, id DESC) = 1
"""

RECORDS_APPEND_NEW = f"""
WITH {_DELIVERED}
SELECT {RECORD_COLUMNS} FROM delivered EXCEPT SELECT {RECORD_COLUMNS} FROM insurance_records
"""

BUSINESS_DATE_RELOAD = f"""
WITH {_DELIVERED},
target AS (
    SELECT businessdate, issuerid, false AS reloaded FROM insurance_records
    WHERE businessdate IS NULL OR businessdate NOT IN {BUSINESS_DATES}
    UNION ALL
    SELECT businessdate, issuerid, true FROM delivered WHERE feed = 1 AND businessdate IN {BUSINESS_DATES}
)
SELECT businessdate, count(*) AS records, count(DISTINCT issuerid) AS issuers, reloaded
FROM target
GROUP BY businessdate, reloaded
"""

SQL_NETWORK_NAME_VARIANTS = f"""
WITH named AS (
    SELECT networkname, count(*) OVER (PARTITION BY networkname) AS uses
    FROM insurance_records
    WHERE networkname IS NOT NULL
)
SELECT {CLEAN_NETWORK_NAME} AS cleannetworkname, count(*) AS records, count(DISTINCT networkname) AS spellings,
       first(networkname ORDER BY uses DESC, networkname) AS usual_spelling
FROM named
GROUP BY cleannetworkname
"""

ISSUER_PROTOCOL_SHARE = f"""
SELECT issuerid,
       count(*) FILTER (protocal = 'https') AS https_records,
       count(*) FILTER (protocal = 'http') AS http_records,
       count(*) FILTER (protocal = 'noprotocal') AS noprotocal_records,
       https_records / count(*) AS https_share,
       count(DISTINCT networkurl) FILTER (protocal = 'http') AS insecure_urls
FROM (SELECT *, {PROTOCOL} AS protocal FROM insurance_records)
GROUP BY issuerid
"""

ISSUER_FAMILIES = """
WITH RECURSIVE links AS (
    SELECT issuerid AS a, issuerid2 AS b FROM insurance_records
    UNION
    SELECT issuerid2, issuerid FROM insurance_records
),
reach AS (
    SELECT a AS issuerid, a AS relative FROM links WHERE a IS NOT NULL GROUP BY a HAVING a = least(a, min(b))
    UNION
    SELECT b, relative FROM reach JOIN links ON a = issuerid WHERE b > relative
),
members AS (SELECT issuerid, min(relative) AS family_id FROM reach GROUP BY issuerid)
SELECT issuerid, family_id,
       count(*) OVER (PARTITION BY family_id) AS family_size,
       sum(count(record_id)) OVER (PARTITION BY family_id)::BIGINT AS family_records
FROM members LEFT JOIN insurance_records USING (issuerid)
GROUP BY issuerid, family_id
"""

RECORD_TEXT_PROFILE = f"""
WITH cells AS (
    SELECT field_name, text, count(text) OVER (PARTITION BY field_name, text) AS uses
    FROM insurance_records UNPIVOT INCLUDE NULLS (text FOR field_name IN ({TEXT_FIELDS}))
)
SELECT field_name,
       count(*) FILTER (text IS NULL) AS null_records,
       count(*) FILTER (text = '') AS empty_records,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_records,
       count(DISTINCT text) AS distinct_values,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY uses DESC, text) AS commonest_value,
       nullif(max(uses), 0) AS commonest_records
FROM cells
GROUP BY field_name
"""

SOURCE_VOLUME_ALERTS = """
WITH daily AS (
    SELECT sourcename, businessdate, count(*) AS n
    FROM (FROM insurance_records UNION ALL BY NAME FROM archived_records)
    WHERE businessdate IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT DISTINCT * FROM (SELECT sourcename, businessdate + unnest(range(0, 36, 7))::INT AS businessdate FROM daily)
    WHERE businessdate <= (SELECT max(businessdate) FROM daily)
)
SELECT j.sourcename, j.businessdate,
       max(coalesce(n, 0)) FILTER (back = 0) AS records,
       median(coalesce(n, 0)) FILTER (back > 0) AS usual_records,
       CASE WHEN records = 0 THEN 'silent'
            WHEN records * 1.6::DOUBLE <= usual_records THEN 'low'
            WHEN records >= usual_records * 1.6 THEN 'high' END AS alert
FROM (SELECT *, unnest(range(0, 36, 7))::INT AS back FROM judged) j
LEFT JOIN daily d ON d.sourcename IS NOT DISTINCT FROM j.sourcename AND d.businessdate = j.businessdate - back
GROUP BY j.sourcename, j.businessdate
HAVING alert IS NOT NULL AND usual_records > 0 AND 2 * abs(sqrt(records) - sqrt(usual_records)) > 3.5
WINDOW runs AS (PARTITION BY j.sourcename, alert, day(j.businessdate)
                ORDER BY year(j.businessdate) * 12 + month(j.businessdate) RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY alert <> 'high' OR j.businessdate - INTERVAL 1 MONTH IS DISTINCT FROM
        lag(j.businessdate) OVER (PARTITION BY j.sourcename, alert, day(j.businessdate) ORDER BY j.businessdate)
     OR records >= quantile_disc(records, 0.5) OVER runs * 1.6::DOUBLE
     OR records * 1.6::DOUBLE <= quantile_disc(records, 0.5) OVER runs
"""

CUSTOMER_RETENTION = """
WITH dated AS (
    SELECT custnum, businessdate,
           date_trunc('month', min(businessdate) OVER (PARTITION BY custnum))::DATE AS first_month
    FROM insurance_records
    WHERE custnum IS NOT NULL AND businessdate IS NOT NULL
)
SELECT first_month, date_diff('month', first_month, businessdate)::INTEGER AS months_since,
       count(DISTINCT custnum) AS customers,
       count(DISTINCT custnum) / (SELECT count(DISTINCT custnum) FROM dated WHERE first_month = d.first_month) AS share
FROM dated d
GROUP BY first_month, months_since
"""

COVER_HISTORY = """
WITH daily AS (
    SELECT *, [networkname, marketcoverage, dentalonlyplan] AS details
    FROM insurance_records
    WHERE issuerid IS NOT NULL AND issuerid2 IS NOT NULL AND custnum IS NOT NULL AND businessdate IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY issuerid, issuerid2, custnum, businessdate)
),
starts AS (
    SELECT * FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY issuerid, issuerid2, custnum ORDER BY businessdate)
)
SELECT issuerid, issuerid2, custnum, (row_number() OVER in_order)::INTEGER AS version_no,
       networkname, marketcoverage, dentalonlyplan,
       businessdate AS valid_from, lead(businessdate) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY issuerid, issuerid2, custnum ORDER BY businessdate)
"""

COVER_PERIODS = """
WITH marked AS (
    SELECT *, businessdate - lag(businessdate) OVER (PARTITION BY custnum, issuerid ORDER BY businessdate) AS silence
    FROM insurance_records
    WHERE custnum IS NOT NULL AND issuerid IS NOT NULL AND businessdate IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 90) OVER (PARTITION BY custnum, issuerid ORDER BY businessdate) AS lapses
    FROM marked
)
SELECT custnum, issuerid, min(businessdate) AS covered_from, max(businessdate) AS covered_to, count(*) AS records
FROM numbered
GROUP BY custnum, issuerid, lapses
"""
