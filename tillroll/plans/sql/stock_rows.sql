-- uses: fct_inventory_daily, dim_date, dim_store, dim_product
-- Stock fact rows with the calendar, store and product attributes reports use.
SELECT f.*, d.fiscal_year, d.fiscal_week, d.is_last_completed_fiscal_week, d.is_last_4_completed_fiscal_weeks,
       s.store_name, p.department, p.category
FROM fct_inventory_daily f
LEFT JOIN dim_date d ON d.calendar_date = f.snapshot_date
LEFT JOIN dim_store s ON s.store_id = f.store_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
