select cast(substr(transaction_time, 1, 2) as integer) as hour, cast(count(*) as bigint) as transactions,
    cast(sum(amount) as double) as spend, cast(count(*) filter (where is_fraud) as bigint) as fraud_count,
    cast((2 * 10000 * count(*) filter (where is_fraud) + count(*)) // (2 * count(*)) as double) / 100 as fraud_rate_pct
from stg_transactions group by 1
