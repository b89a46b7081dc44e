-- requires: valid_bars
WITH v AS (
  SELECT DISTINCT ON (bar_id) bar_id, date, company, landed_at,
         date_diff('day', date, CAST(timezone('UTC', landed_at) AS DATE)) AS late
  FROM valid_bars),
firsts AS (
  SELECT company, date, first(late ORDER BY landed_at, bar_id) AS late FROM v GROUP BY company, date)
SELECT company, count(*) AS late_bars, CAST(max(late) AS INTEGER) AS max_days_late,
       (SELECT count(*) FROM firsts f WHERE f.company = v.company AND f.late > 3) AS late_keys
FROM v WHERE late > 3 GROUP BY company
