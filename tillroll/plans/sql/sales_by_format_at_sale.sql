-- uses: fct_sales_line, store_history, dim_store, fiscal_calendar
-- Sales by the store format of the version that holds the day of sale, the first version standing for earlier days.
WITH formats AS (
  SELECT f.*, c.fiscal_year, s.store_format AS format_today,
         CASE WHEN f.store_id = 'UNKNOWN' THEN 'Unknown' ELSE (
           SELECT arg_min(struct_pack(v := h.store_format), h.valid_from).v FROM store_history h
           WHERE h.store_id = f.store_id AND f.sales_date <= h.valid_to) END AS format_at_sale
  FROM fct_sales_line f LEFT JOIN dim_store s ON s.store_id = f.store_id LEFT JOIN fiscal_calendar c ON c.calendar_date = f.sales_date
)
SELECT fiscal_year, format_at_sale, format_today, count(DISTINCT store_id)::BIGINT AS stores,
       sum(net_sales_amount_usd)::DECIMAL(38,2) AS net_sales, sum(gross_margin_usd)::DECIMAL(38,2) AS gross_margin,
       count(DISTINCT transaction_id) FILTER (WHERE line_type = 'Sale')::BIGINT AS transactions
FROM formats GROUP BY ALL
