-- requires: valid_bars
-- Opening prices: the first-landed valid bar per trading day and registered company.
SELECT date, company, open FROM (
  SELECT date, company, open,
         row_number() OVER (PARTITION BY date, company ORDER BY landed_at, bar_id) AS rn
  FROM valid_bars
) WHERE rn = 1
