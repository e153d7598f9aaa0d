select merchant_name, cast(count(*) as bigint) as transactions,
    cast(count(*) filter (where is_fraud) as bigint) as fraud_count,
    cast(coalesce(sum(amount) filter (where is_fraud), 0) as double) as fraud_amount,
    cast(count(distinct customer_id) filter (where is_fraud) as bigint) as defrauded_customers,
    cast((2 * 10000 * count(*) filter (where is_fraud) + count(*)) // (2 * count(*)) as double) / 100 as fraud_rate_pct
from stg_transactions where merchant_name is not null group by 1
