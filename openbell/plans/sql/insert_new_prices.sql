-- requires: valid_bars
WITH firsts AS (
  SELECT date, company, open, landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS incoming,
         row_number() OVER (PARTITION BY date, company, landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                            ORDER BY landed_at, bar_id) AS rn
  FROM valid_bars
)
SELECT n.date, n.company, n.open FROM firsts n
WHERE n.incoming AND n.rn = 1
  AND NOT EXISTS (SELECT 1 FROM firsts o WHERE NOT o.incoming AND o.date = n.date AND o.company = n.company)
