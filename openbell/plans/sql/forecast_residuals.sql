-- requires: mean_model_forecast, price_ingest
SELECT f.date, f.company, f.model_predicted, CAST(p.open - f.model_predicted AS DECIMAL(15,2)) AS residual, f.as_of
FROM mean_model_forecast f LEFT JOIN price_ingest p ON p.date = f.date AND p.company = f.company
