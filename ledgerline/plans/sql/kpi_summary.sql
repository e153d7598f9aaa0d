--marts: monthly_trends customer_segments
select
    (select sum(total_spend) from mart_monthly_trends) as total_spend,
    cast((select sum(total_transactions) from mart_monthly_trends) as bigint) as total_transactions,
    (select avg(fraud_rate_pct) from mart_monthly_trends) as avg_fraud_rate_pct,
    cast((select count(distinct customer_id) from mart_customer_segments) as bigint) as unique_customers
