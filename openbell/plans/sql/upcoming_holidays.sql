-- requires: calendar
SELECT DISTINCT c.day AS run_day, h.day AS holiday
FROM calendar c JOIN holidays h ON h.day > c.day AND h.day < c.day + 4
WHERE c.is_trading AND c.day BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
