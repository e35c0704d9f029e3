-- Per landed quarter folder, the required member files it lacks.
WITH files AS (
  SELECT regexp_extract(path, '^landing/financial-statements/([0-9]{4}q[1-4])/([^/]+)$', 1) AS quarter,
         regexp_extract(path, '^landing/financial-statements/([0-9]{4}q[1-4])/([^/]+)$', 2) AS file
  FROM quarter_archives
),
q AS (SELECT quarter, list(file) AS files FROM files WHERE quarter <> '' GROUP BY quarter)
SELECT quarter,
       len(list_filter(['sub.txt', 'num.txt', 'tag.txt'], lambda x: NOT list_contains(files, x))) = 0 AS complete,
       list_filter(['sub.txt', 'num.txt', 'tag.txt'], lambda x: NOT list_contains(files, x)) AS missing
FROM q
