-- uses: web_orders
-- Orders whose local business date differs from their UTC date.
SELECT count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE try_cast(order_ts AS TIMESTAMPTZ) IS NOT NULL
                        AND (timezone('UTC', try_cast(order_ts AS TIMESTAMPTZ)))::DATE <> try_cast(order_ts[1:10] AS DATE))::BIGINT AS shifted_orders
FROM web_orders
