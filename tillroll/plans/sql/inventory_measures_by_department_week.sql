-- uses: stock_rows
-- Stock measures per department and week; stock taken on the group's last day only.
WITH g AS (
  SELECT department, fiscal_year, fiscal_week, max(snapshot_date) AS last_snapshot_date,
         count(*) FILTER (WHERE is_out_of_stock) AS out_of_stock_days, count(*) AS n
  FROM stock_rows GROUP BY ALL
), lastday AS (
  SELECT s.department, s.fiscal_year, s.fiscal_week, sum(s.on_hand_units) AS u, sum(s.on_hand_value_usd) AS v
  FROM stock_rows s JOIN g ON g.department IS NOT DISTINCT FROM s.department AND g.fiscal_year = s.fiscal_year
       AND g.fiscal_week = s.fiscal_week AND s.snapshot_date = g.last_snapshot_date
  GROUP BY ALL
)
SELECT g.department, g.fiscal_year, g.fiscal_week, g.last_snapshot_date, l.u::DECIMAL(38,3) AS on_hand_units,
       l.v::DECIMAL(38,2) AS on_hand_value, g.out_of_stock_days::BIGINT AS out_of_stock_days,
       g.out_of_stock_days::DOUBLE / g.n AS out_of_stock_rate
FROM g JOIN lastday l ON l.department IS NOT DISTINCT FROM g.department AND l.fiscal_year = g.fiscal_year
     AND l.fiscal_week = g.fiscal_week
