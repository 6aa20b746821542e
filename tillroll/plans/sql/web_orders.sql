-- uses:
-- Parseable web order documents, one copy per order id (latest delivery wins).
WITH docs AS (
  SELECT value, _ingested_at, _row_number, _source_file FROM ecom_orders WHERE json_valid(value)
), parsed AS (
  SELECT json_extract_string(value, '$.orderId') AS order_id,
         json_extract_string(value, '$.orderTs') AS order_ts,
         json_extract_string(value, '$.fulfilmentStoreId') AS store_raw,
         json_extract_string(value, '$.loyaltyId') AS loyalty_id,
         json_extract_string(value, '$.currency') AS currency,
         json_extract_string(value, '$.status') AS status,
         json_extract(value, '$.lines') AS lines_json,
         _ingested_at, _row_number, _source_file
  FROM docs WHERE json_type(value) = 'OBJECT'
)
SELECT * FROM parsed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _row_number DESC, _source_file DESC) = 1
