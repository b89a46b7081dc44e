-- requires: signals_mean_model
SELECT date, count(*) FILTER (WHERE action = 'buy') AS buys, count(*) FILTER (WHERE action = 'sell') AS sells,
       count(*) AS companies
FROM signals_mean_model GROUP BY date
