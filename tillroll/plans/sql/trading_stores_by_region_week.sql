-- uses: sales_rows
-- Trading stores and net sales per region and fiscal week.
SELECT store_region AS region, fiscal_year, fiscal_week, count(DISTINCT store_id)::BIGINT AS trading_stores,
       sum(net_sales_amount_usd)::DECIMAL(38,2) AS net_sales,
       sum(net_sales_amount_usd)::DOUBLE / count(DISTINCT store_id) AS net_sales_per_store
FROM sales_rows GROUP BY ALL
