-- Status of each request body: 400 bad input, 500 not scorable, 200 otherwise.
WITH parsed AS (
  SELECT request_id, content_type,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM scoring_requests
),
typed AS (
  SELECT request_id, content_type, doc,
         json_type(doc) AS doc_type,
         json_type(doc, '$.features') AS features_type,
         CASE WHEN json_type(doc, '$.features') = 'ARRAY'
              THEN json_extract(doc, '$.features[*]') END AS records
  FROM parsed
)
SELECT request_id,
       CASE WHEN content_type <> 'application/json' THEN 400
            WHEN doc IS NULL THEN 400
            WHEN doc_type <> 'OBJECT' OR features_type IS NULL THEN 400
            WHEN records IS NULL OR len(records) = 0 THEN 500
            WHEN NOT list_bool_and(list_transform(records, lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$."Area"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT'), false) AND coalesce(json_type(e, '$."Perimeter"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT'), false) AND coalesce(json_type(e, '$."Compactness"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT'), false) AND coalesce(json_type(e, '$."Kernel.Length"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT'), false) AND coalesce(json_type(e, '$."Kernel.Width"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT'), false) AND coalesce(json_type(e, '$."Asymmetry.Coeff"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT'), false) AND coalesce(json_type(e, '$."Kernel.Groove"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT'), false))) THEN 500
            ELSE 200 END::INTEGER AS status,
       CASE WHEN status = 200 THEN len(records) END::INTEGER AS records
FROM typed
