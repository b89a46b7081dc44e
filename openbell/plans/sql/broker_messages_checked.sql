-- Known-kind broker messages, one per msg_id, with the reason a body cannot be read.
WITH m AS (
  SELECT DISTINCT ON (msg_id) msg_id, received_at, kind, body,
    CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END AS jb,
    CASE lower(kind) WHEN 'openorder' THEN 'openOrder' WHEN 'orderstatus' THEN 'orderStatus'
                     WHEN 'execdetails' THEN 'execDetails' END AS kind2
  FROM broker_messages)
SELECT msg_id, received_at, kind, kind2, body, jb,
  CASE WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
       WHEN json_type(jb) <> 'OBJECT' THEN 'bad_json'
       WHEN NOT (CASE
          WHEN kind2 = 'orderStatus' THEN coalesce(json_type(jb, '$.orderId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.status') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.filled') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.remaining') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.lastFillPrice') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
          WHEN kind2 = 'openOrder' THEN coalesce(json_type(jb, '$.orderId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.contract.symbol') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.contract.secType') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.contract.exchange') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.contract.currency') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.order.action') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.order.orderType') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.order.totalQuantity') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.orderState.status') IN ('VARCHAR', 'NULL'), true)
          WHEN kind2 = 'execDetails' THEN coalesce(json_type(jb, '$.execution.orderId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.contract.symbol') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.contract.secType') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.contract.exchange') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.contract.currency') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.reqId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.execution.execId') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(jb, '$.execution.shares') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.execution.price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(jb, '$.execution.lastLiquidity') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true)
          END) THEN 'bad_field' END AS reason
FROM m WHERE kind2 IS NOT NULL
