-- uses: sales_rows
-- Year to date against the same days of last year.
SELECT 'YTD' AS period, sum(net_sales_amount_usd)::DECIMAL(38,2) AS net_sales,
       count(DISTINCT transaction_id) FILTER (WHERE line_type = 'Sale')::BIGINT AS transactions,
       sum(net_sales_amount_usd)::DOUBLE / NULLIF(count(DISTINCT transaction_id) FILTER (WHERE line_type = 'Sale'), 0) AS average_basket_value
FROM sales_rows WHERE is_fiscal_ytd
UNION ALL
SELECT 'Prior YTD', sum(net_sales_amount_usd)::DECIMAL(38,2),
       count(DISTINCT transaction_id) FILTER (WHERE line_type = 'Sale')::BIGINT,
       sum(net_sales_amount_usd)::DOUBLE / NULLIF(count(DISTINCT transaction_id) FILTER (WHERE line_type = 'Sale'), 0)
FROM sales_rows WHERE is_prior_fiscal_ytd
