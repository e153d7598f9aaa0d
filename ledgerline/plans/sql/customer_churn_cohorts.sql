, per_customer as (
    select customer_id, max(transaction_date) as last_date, max(signup_date) as signup
    from int_customer_transactions group by 1
),
flagged as (
    select strftime(signup, '%Y-%m') as signup_month,
        coalesce((select max(transaction_date) from stg_transactions) - last_date > 90, false) as churned
    from per_customer
)
select signup_month, cast(count(*) as bigint) as customers,
    cast(count(*) filter (where churned) as bigint) as churned_customers,
    cast((2 * 10000 * count(*) filter (where churned) + count(*)) // (2 * count(*)) as double) / 100 as churn_pct
from flagged group by 1
