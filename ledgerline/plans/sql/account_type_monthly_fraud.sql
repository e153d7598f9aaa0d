select account_type, strftime(transaction_date, '%Y-%m') as year_month, cast(count(*) as bigint) as transactions,
    cast(count(*) filter (where is_fraud) as bigint) as fraud_count,
    cast(coalesce(sum(amount) filter (where is_fraud), 0) as double) as fraud_amount,
    cast((2 * 10000 * count(*) filter (where is_fraud) + count(*)) // (2 * count(*)) as double) / 100 as fraud_rate_pct
from int_customer_transactions group by 1, 2
