, b as (
    select merchant_category,
        case when amount > 800 then 'above_800' when amount <= 800 then 'up_to_800' end as amount_band, is_fraud
    from stg_transactions
)
select merchant_category, amount_band, cast(count(*) as bigint) as transactions,
    cast(count(*) filter (where is_fraud) as bigint) as fraud_count,
    cast((2 * 10000 * count(*) filter (where is_fraud) + count(*)) // (2 * count(*)) as double) / 100 as fraud_rate_pct
from b group by 1, 2
