-- Company id per request from the registry documents; the smallest position wins.
WITH entries AS (
  SELECT CAST(e.key AS BIGINT) AS position,
         CAST(json_extract(e.value, '$.cik_str') AS BIGINT) AS cik,
         json_extract_string(e.value, '$.ticker') AS ticker
  FROM registry_docs d, json_each(d.body) e
),
best AS (SELECT ticker, arg_min(cik, position) AS cik FROM entries GROUP BY ticker)
SELECT r.request_id, b.cik FROM lookup_requests r LEFT JOIN best b ON b.ticker = r.ticker
