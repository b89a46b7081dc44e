-- requires: bar_reasons
SELECT bar_id, date, company, landed_at, cents AS open FROM bar_reasons WHERE reason IS NULL
