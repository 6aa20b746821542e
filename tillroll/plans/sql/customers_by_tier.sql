-- uses: dim_customer
-- Customers per loyalty tier and placeholder flag.
SELECT loyalty_tier, is_placeholder, count(*)::BIGINT AS customers FROM dim_customer GROUP BY ALL
