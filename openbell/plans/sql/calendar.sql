-- Calendar days from a week before the first price or holiday to a month after
-- the last one, with the trading flag.
SELECT d AS day, isodow(d) <= 5 AND d NOT IN (SELECT day FROM holidays WHERE day IS NOT NULL) AS is_trading
FROM (SELECT CAST(unnest(generate_series(
        CAST(least((SELECT min(day) FROM holidays), (SELECT min(CAST(date AS DATE)) FROM bars)) - 7 AS TIMESTAMP),
        CAST(greatest((SELECT max(day) FROM holidays), (SELECT max(CAST(date AS DATE)) FROM bars)) + 31 AS TIMESTAMP),
        INTERVAL 1 DAY)) AS DATE) AS d)
