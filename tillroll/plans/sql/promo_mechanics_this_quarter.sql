-- uses: sales_rows
-- Mechanics ranked by net sales of promoted lines this fiscal quarter.
SELECT promotion_mechanic, sum(net_sales_amount_usd)::DECIMAL(38,2) AS net_sales,
       rank() OVER (ORDER BY sum(net_sales_amount_usd) DESC NULLS LAST)::INTEGER AS sales_rank
FROM sales_rows WHERE is_promo_sale AND is_current_fiscal_quarter GROUP BY ALL
