-- requires: valid_bars
WITH v AS (SELECT DISTINCT ON (bar_id) * FROM valid_bars)
SELECT date, company, count(*) AS n_bars, count(DISTINCT open) AS n_opens,
       first(open ORDER BY landed_at, bar_id) AS kept_open,
       first(open ORDER BY landed_at DESC, bar_id DESC) AS last_open
FROM v GROUP BY date, company HAVING count(DISTINCT open) >= 2
