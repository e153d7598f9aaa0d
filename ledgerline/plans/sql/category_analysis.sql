-- Spend and fraud per merchant category. Rounded ratios use exact integer
-- arithmetic: round(n / d, k) = sign * ((2 * 10^k * |n| + |d|) // (2 * |d|)) / 10^k.
, grouped as (
    select
        merchant_category,
        count(*) as total_transactions,
        sum(amount) as total_spend,
        count(amount) as amounts,
        cast(sum(amount) * 100 as hugeint) as spend_pence,
        count(*) filter (where is_fraud) as fraud_count
    from stg_transactions
    group by merchant_category
)
select
    merchant_category,
    cast(total_transactions as bigint) as total_transactions,
    cast(total_spend as double) as total_spend,
    cast(sign(spend_pence) * ((2 * abs(spend_pence) + amounts) // (2 * nullif(amounts, 0))) as double) / 100 as avg_transaction_value,
    cast(fraud_count as bigint) as fraud_count,
    cast((2 * 10000 * fraud_count + total_transactions) // (2 * total_transactions) as double) / 100 as fraud_rate_pct
from grouped
