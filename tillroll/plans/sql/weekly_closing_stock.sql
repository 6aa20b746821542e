-- uses: stock_rows
-- Company closing stock per fiscal week with readings.
WITH g AS (
  SELECT fiscal_year, fiscal_week, max(snapshot_date) AS closing_date,
         count(*) FILTER (WHERE is_out_of_stock)::DOUBLE / count(*) AS out_of_stock_rate
  FROM stock_rows GROUP BY ALL
)
SELECT g.fiscal_year, g.fiscal_week, g.closing_date, sum(s.on_hand_units)::DECIMAL(38,3) AS on_hand_units,
       sum(s.on_hand_value_usd)::DECIMAL(38,2) AS on_hand_value, g.out_of_stock_rate
FROM g JOIN stock_rows s ON s.fiscal_year = g.fiscal_year AND s.fiscal_week = g.fiscal_week AND s.snapshot_date = g.closing_date
GROUP BY g.fiscal_year, g.fiscal_week, g.closing_date, g.out_of_stock_rate
