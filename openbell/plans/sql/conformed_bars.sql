-- Every landed bar with its calendar day and its open rounded half up to cents
-- from the shortest decimal text (null when unusable), copies kept.
SELECT bar_id, CAST(date AS DATE) AS date, company, landed_at, open AS raw_open,
       try_cast(round(try_cast(CAST(open AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(15,2)) AS cents
FROM bars
