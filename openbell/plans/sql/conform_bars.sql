-- requires: conformed_bars
SELECT DISTINCT ON (bar_id) bar_id, date, cents AS open, company FROM conformed_bars
