-- All and fraud-only measures per observed (account_type, merchant_category);
-- pairs with a NULL key never match the fraud side and show zero fraud.
, totals as (
    select account_type, merchant_category,
        count(*) as total_transactions, sum(amount) as total_amount, count(amount) as amounts,
        cast(sum(amount) * 100 as hugeint) as spend_pence
    from int_customer_transactions group by 1, 2
),
fraud as (
    select account_type, merchant_category,
        count(*) as fraud_transactions, sum(amount) as fraud_amount, count(amount) as fraud_amounts,
        cast(sum(amount) * 100 as hugeint) as fraud_pence, min(amount) as min_fraud, max(amount) as max_fraud
    from int_customer_transactions where is_fraud group by 1, 2
)
select
    t.account_type, t.merchant_category,
    cast(t.total_transactions as bigint) as total_transactions,
    cast(t.total_amount as double) as total_amount,
    cast(sign(t.spend_pence) * ((2 * abs(t.spend_pence) + t.amounts) // (2 * nullif(t.amounts, 0))) as double) / 100 as avg_amount,
    cast(coalesce(f.fraud_transactions, 0) as bigint) as fraud_transactions,
    cast(case when f.fraud_transactions > 0 then f.fraud_amount else 0 end as double) as total_fraud_amount,
    case when f.fraud_transactions > 0 then (cast(sign(f.fraud_pence) * ((2 * abs(f.fraud_pence) + f.fraud_amounts) // (2 * nullif(f.fraud_amounts, 0))) as double) / 100) else 0 end as avg_fraud_amount,
    cast(case when f.fraud_transactions > 0 then f.min_fraud else 0 end as double) as min_fraud_amount,
    cast(case when f.fraud_transactions > 0 then f.max_fraud else 0 end as double) as max_fraud_amount,
    cast((2 * 10000 * coalesce(f.fraud_transactions, 0) + t.total_transactions) // (2 * t.total_transactions) as double) / 100 as fraud_rate_pct
from totals t
left join fraud f on t.account_type = f.account_type and t.merchant_category = f.merchant_category
