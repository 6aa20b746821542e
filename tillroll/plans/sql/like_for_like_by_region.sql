-- uses: sales_rows
-- Like-for-like growth 2026 against 2025 over the same fiscal days, comparable stores only.
WITH cutoff AS (SELECT max(fiscal_day_of_year) AS c FROM sales_rows WHERE fiscal_year = 2026),
comp AS (
  SELECT r.* FROM sales_rows r, cutoff
  WHERE r.store_status = 'Open' AND r.comparable_from_fiscal_year <= 2026
    AND r.fiscal_year IN (2026, 2025) AND r.fiscal_day_of_year <= cutoff.c
), g AS (
  SELECT store_region AS region,
         count(*) FILTER (WHERE fiscal_year = 2026) AS ty_lines,
         count(DISTINCT store_id) FILTER (WHERE fiscal_year = 2026) AS comparable_stores,
         sum(net_sales_amount_usd) FILTER (WHERE fiscal_year = 2026) AS ty,
         sum(net_sales_amount_usd) FILTER (WHERE fiscal_year = 2025) AS ly
  FROM comp GROUP BY ALL
)
SELECT region, comparable_stores::BIGINT AS comparable_stores, ty::DECIMAL(38,2) AS net_sales_ty,
       ly::DECIMAL(38,2) AS net_sales_ly, ty::DOUBLE / NULLIF(ly::DOUBLE, 0) - 1 AS lfl_growth
FROM g WHERE ty_lines > 0
