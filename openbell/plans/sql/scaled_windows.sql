-- requires: lag_features
SELECT as_of, company,
  list_transform(lags, lambda v: CAST(CAST(v - list_min(lags) AS DOUBLE)
      / CAST(CASE WHEN list_max(lags) = list_min(lags) THEN 1 ELSE list_max(lags) - list_min(lags) END AS DOUBLE) AS FLOAT)) AS x,
  CAST(list_min(lags) AS DOUBLE) AS lo, CAST(list_max(lags) AS DOUBLE) AS hi
FROM lag_features
