-- uses: fx_rate_daily, pos_checked, pos_sales_line, web_orders, online_sales_line, product
-- Product pairs that share a basket, by a self join of baskets.
WITH sold AS (
  SELECT * FROM pos_sales_line UNION ALL BY NAME SELECT * FROM online_sales_line
), held AS (
  SELECT DISTINCT concat_ws('|', sales_channel, coalesce(store_id, '?'), coalesce(register_number, '?'), coalesce(sales_date::VARCHAR, '?'),
                            coalesce(transaction_id, '?')) AS basket, product_id
  FROM sold WHERE line_type = 'Sale' AND NOT is_test_transaction AND product_id IN (SELECT product_id FROM product)
), single AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS baskets_together, any_value(x.n)::BIGINT AS baskets_a,
       any_value(y.n)::BIGINT AS baskets_b, (SELECT count(DISTINCT basket) FROM held)::BIGINT AS all_baskets,
       count(*)::DOUBLE * (SELECT count(DISTINCT basket) FROM held) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
