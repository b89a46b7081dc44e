-- requires: bar_reasons
SELECT DISTINCT ON (bar_id) bar_id, date, company, landed_at, reason
FROM bar_reasons WHERE reason IS NOT NULL
