WITH expected(tensor, shape) AS (VALUES
  ('lstm_kernel', [1, 200]), ('lstm_recurrent_kernel', [50, 200]), ('lstm_bias', [200]),
  ('dense1_kernel', [50, 64]), ('dense1_bias', [64]), ('dense2_kernel', [64, 1]), ('dense2_bias', [1])),
rows AS (
  SELECT w.model_name, w.tensor,
         e.tensor IS NOT NULL AND CAST(w.shape AS INTEGER[]) = CAST(e.shape AS INTEGER[])
           AND len(w.values) = list_product(w.shape) AS ok,
         len(w.values) AS n
  FROM model_weights w LEFT JOIN expected e ON e.tensor = w.tensor)
SELECT model_name, count(*) AS n_tensors, CAST(sum(n) AS BIGINT) AS n_params,
       count(*) = 7 AND count(DISTINCT CASE WHEN ok THEN tensor END) = 7 AND bool_and(ok) AS complete
FROM rows GROUP BY model_name
