-- Lifetime profile per customer; mode ties go to the smallest category and
-- deciles break spend ties by customer_id.
, metrics as (
    select
        customer_id,
        max(full_name) as full_name,
        max(email) as email,
        max(account_type) as account_type,
        max(credit_score) as credit_score,
        max(credit_band) as credit_band,
        max(annual_income) as annual_income,
        max(customer_is_active) as is_active,
        count(*) as total_transactions,
        sum(amount) as total_spend,
        count(amount) as amounts,
        cast(sum(amount) * 100 as hugeint) as spend_pence,
        max(amount) as max_transaction_value,
        min(transaction_date) as first_transaction_date,
        max(transaction_date) as last_transaction_date,
        count(distinct merchant_category) as unique_categories_used,
        count(*) filter (where is_fraud) as fraud_transaction_count
    from int_customer_transactions
    group by customer_id
),
category_counts as (
    select customer_id, merchant_category,
        row_number() over (partition by customer_id order by count(*) desc, merchant_category) as rn
    from int_customer_transactions
    where merchant_category is not null
    group by customer_id, merchant_category
),
deciled as (
    select m.*, c.merchant_category as top_spend_category,
        ntile(10) over (order by total_spend desc nulls last, m.customer_id) as spend_decile
    from metrics m
    left join category_counts c on c.customer_id = m.customer_id and c.rn = 1
)
select
    customer_id, full_name, email, account_type, credit_score, credit_band,
    cast(annual_income as double) as annual_income, is_active,
    cast(total_transactions as bigint) as total_transactions,
    cast(total_spend as double) as total_spend,
    cast(sign(spend_pence) * ((2 * abs(spend_pence) + amounts) // (2 * nullif(amounts, 0))) as double) / 100 as avg_transaction_value,
    cast(max_transaction_value as double) as max_transaction_value,
    first_transaction_date, last_transaction_date,
    cast(last_transaction_date - first_transaction_date as bigint) as active_days,
    cast(unique_categories_used as bigint) as unique_categories_used,
    top_spend_category,
    cast(fraud_transaction_count as bigint) as fraud_transaction_count,
    cast((2 * 10000 * fraud_transaction_count + total_transactions) // (2 * total_transactions) as double) / 100 as fraud_rate_pct,
    cast(spend_decile as bigint) as spend_decile,
    case when spend_decile <= 2 then 'high_value' when spend_decile <= 7 then 'mid_value' else 'low_value' end as customer_segment
from deciled
