-- requires: signals_mean_model
SELECT company, count(*) AS n_forecasts, count(residual) AS n_settled,
  CAST(sum(residual) AS DOUBLE) / count(residual) AS mean_residual,
  CAST(sum(abs(residual)) AS DOUBLE) / count(residual) AS mean_abs_residual,
  CAST(max(abs(residual)) AS DECIMAL(15,2)) AS max_abs_residual
FROM signals_mean_model GROUP BY company
