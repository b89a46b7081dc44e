SELECT company, count(DISTINCT bar_id) AS bars, min(CAST(date AS DATE)) AS first_day,
       max(CAST(date AS DATE)) AS last_day
FROM bars
WHERE company IS NOT NULL AND company NOT IN (SELECT short_name FROM companies)
GROUP BY company
