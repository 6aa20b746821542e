-- uses: fct_sales_line, fct_inventory_daily, dim_date
-- Closing stock against the daily rate of sale of the last four completed weeks.
WITH days AS (SELECT calendar_date AS d FROM dim_date WHERE is_last_4_completed_fiscal_weeks),
stock AS (SELECT * FROM fct_inventory_daily WHERE snapshot_date IN (SELECT d FROM days)),
sold AS (SELECT store_id, product_id, sum(quantity_units) AS q FROM fct_sales_line WHERE sales_date IN (SELECT d FROM days) GROUP BY ALL),
last AS (SELECT * FROM stock QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC) = 1)
SELECT l.store_id, l.product_id, l.snapshot_date AS last_snapshot_date, l.on_hand_units, l.on_hand_value_usd,
       (SELECT count(*) FROM stock s WHERE s.store_id = l.store_id AND s.product_id = l.product_id AND s.is_out_of_stock)::BIGINT AS out_of_stock_days,
       coalesce(q, 0)::DECIMAL(38,3) AS units_sold, CASE WHEN q > 0 THEN l.on_hand_units::DOUBLE / (q::DOUBLE / 28) END AS days_of_cover
FROM last l LEFT JOIN sold ON sold.store_id = l.store_id AND sold.product_id = l.product_id
