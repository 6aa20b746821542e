-- uses: fct_sales_line, dim_date, dim_store, dim_product, dim_customer, dim_promotion
-- Fact lines with every dimension attribute a sales report filters or groups on.
SELECT f.*, d.fiscal_year, d.fiscal_quarter, d.fiscal_week, d.fiscal_week_start_date, d.fiscal_period_name,
       d.fiscal_day_of_year, d.is_last_completed_fiscal_week, d.is_last_4_completed_fiscal_weeks,
       d.is_current_fiscal_quarter, d.is_fiscal_ytd, d.is_prior_fiscal_ytd,
       s.store_name, s.region AS store_region, s.store_status, s.comparable_from_fiscal_year,
       p.department, p.category, p.subcategory, p.product_name,
       c.loyalty_tier, pr.promotion_mechanic
FROM fct_sales_line f
LEFT JOIN dim_date d ON d.calendar_date = f.sales_date
LEFT JOIN dim_store s ON s.store_id = f.store_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_promotion pr ON pr.promotion_id = f.promotion_id
