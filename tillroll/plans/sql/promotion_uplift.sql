-- uses: fct_sales_line, dim_promotion, promotion_item
-- Sales of each promotion's products while it ran and in as many days before, by a join over days.
WITH p AS (
  SELECT *, CASE WHEN end_date >= start_date THEN end_date - start_date + 1 END::INTEGER AS days FROM dim_promotion WHERE promotion_id <> 'NO_PROMO'
), s AS (
  SELECT p.promotion_id, f.sales_date >= p.start_date AS running, f.quantity_units AS q, f.net_sales_amount_usd AS n, f.gross_margin_usd AS m
  FROM p JOIN promotion_item i ON i.promotion_id = p.promotion_id
  JOIN fct_sales_line f ON f.product_id = i.product_id AND f.sales_date BETWEEN p.start_date - p.days AND p.end_date
), t AS (
  SELECT promotion_id, sum(q) FILTER (WHERE running) AS pq, sum(n) FILTER (WHERE running) AS pn, sum(m) FILTER (WHERE running) AS pm,
         sum(q) FILTER (WHERE NOT running) AS bq, sum(n) FILTER (WHERE NOT running) AS bn, sum(m) FILTER (WHERE NOT running) AS bm
  FROM s GROUP BY ALL
)
SELECT p.promotion_id, p.promotion_mechanic, p.days, (SELECT count(*) FROM promotion_item i WHERE i.promotion_id = p.promotion_id)::BIGINT AS products,
       CASE WHEN days IS NOT NULL THEN coalesce(pq, 0) END::DECIMAL(38,3) AS promo_units,
       CASE WHEN days IS NOT NULL THEN coalesce(pn, 0) END::DECIMAL(38,2) AS promo_net_sales,
       CASE WHEN days IS NOT NULL THEN coalesce(pm, 0) END::DECIMAL(38,2) AS promo_margin,
       CASE WHEN days IS NOT NULL THEN coalesce(bq, 0) END::DECIMAL(38,3) AS baseline_units,
       CASE WHEN days IS NOT NULL THEN coalesce(bn, 0) END::DECIMAL(38,2) AS baseline_net_sales,
       CASE WHEN days IS NOT NULL THEN coalesce(bm, 0) END::DECIMAL(38,2) AS baseline_margin,
       CASE WHEN bq > 0 AND p.end_date < DATE '2026-09-27' AND p.start_date - p.days >= (SELECT min(sales_date) FROM fct_sales_line)
            THEN coalesce(pq, 0)::DOUBLE / bq::DOUBLE - 1 END AS uplift
FROM p LEFT JOIN t ON t.promotion_id = p.promotion_id
