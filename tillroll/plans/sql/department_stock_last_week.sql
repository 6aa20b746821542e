-- uses: stock_rows
-- Department stock on its last snapshot day of the last completed week.
WITH w AS (SELECT * FROM stock_rows WHERE is_last_completed_fiscal_week),
l AS (SELECT department, max(snapshot_date) AS d FROM w GROUP BY ALL)
SELECT w.department, sum(on_hand_units)::DECIMAL(38,3) AS on_hand_units, sum(on_hand_value_usd)::DECIMAL(38,2) AS on_hand_value
FROM w JOIN l ON l.department IS NOT DISTINCT FROM w.department AND w.snapshot_date = l.d GROUP BY ALL
