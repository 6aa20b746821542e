-- uses: sales_rows
-- Every standard sales measure per store and fiscal week; ratios are ratios of sums.
WITH a AS (
  SELECT store_id, fiscal_year, fiscal_week,
         sum(net_sales_amount_usd) AS net_sales, sum(gross_sales_amount_usd) AS gross_sales,
         sum(discount_amount_usd) AS discount_amount, sum(quantity_units) AS units_sold,
         count(DISTINCT transaction_id) FILTER (WHERE line_type = 'Sale') AS transactions,
         sum(gross_margin_usd) AS gross_margin,
         sum(net_sales_amount_usd) FILTER (WHERE line_type = 'Sale') AS sales_before_returns,
         -coalesce(sum(net_sales_amount_usd) FILTER (WHERE line_type = 'Return'), 0) AS return_amount,
         coalesce(sum(net_sales_amount_usd) FILTER (WHERE is_promo_sale), 0) AS promo_net_sales,
         coalesce(sum(net_sales_amount_usd) FILTER (WHERE sales_channel = 'Online'), 0) AS online_net_sales
  FROM sales_rows GROUP BY ALL
)
SELECT store_id, fiscal_year, fiscal_week, net_sales::DECIMAL(38,2) AS net_sales, gross_sales::DECIMAL(38,2) AS gross_sales,
       discount_amount::DECIMAL(38,2) AS discount_amount, units_sold::DECIMAL(38,3) AS units_sold,
       transactions::BIGINT AS transactions,
       net_sales::DOUBLE / NULLIF(transactions, 0) AS average_basket_value,
       units_sold::DOUBLE / NULLIF(transactions, 0) AS units_per_transaction,
       gross_margin::DECIMAL(38,2) AS gross_margin, gross_margin::DOUBLE / NULLIF(net_sales::DOUBLE, 0) AS gross_margin_pct,
       sales_before_returns::DECIMAL(38,2) AS sales_before_returns, return_amount::DECIMAL(38,2) AS return_amount,
       return_amount::DOUBLE / NULLIF(sales_before_returns::DOUBLE, 0) AS return_rate,
       promo_net_sales::DECIMAL(38,2) AS promo_net_sales, promo_net_sales::DOUBLE / NULLIF(net_sales::DOUBLE, 0) AS promo_sales_share,
       online_net_sales::DECIMAL(38,2) AS online_net_sales, online_net_sales::DOUBLE / NULLIF(net_sales::DOUBLE, 0) AS online_sales_share
FROM a
