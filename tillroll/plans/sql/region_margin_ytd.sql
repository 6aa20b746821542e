-- uses: sales_rows
-- Gross margin % by region, fiscal year to date.
SELECT store_region AS region, sum(net_sales_amount_usd)::DECIMAL(38,2) AS net_sales,
       sum(gross_margin_usd)::DECIMAL(38,2) AS gross_margin,
       sum(gross_margin_usd)::DOUBLE / NULLIF(sum(net_sales_amount_usd)::DOUBLE, 0) AS gross_margin_pct
FROM sales_rows WHERE is_fiscal_ytd GROUP BY ALL
