select credit_band, cast(count(*) as bigint) as transactions, cast(count(distinct customer_id) as bigint) as customers,
    cast(sum(amount) as double) as total_amount, cast(count(*) filter (where is_fraud) as bigint) as fraud_count,
    cast((2 * 10000 * count(*) filter (where is_fraud) + count(*)) // (2 * count(*)) as double) / 100 as fraud_rate_pct
from int_customer_transactions group by 1
