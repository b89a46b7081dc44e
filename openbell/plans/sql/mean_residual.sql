-- requires: forecast_residuals
SELECT company, count(residual) AS n_residuals,
       CAST(sum(residual) AS DOUBLE) / count(residual) AS mean_residual
FROM forecast_residuals GROUP BY company
