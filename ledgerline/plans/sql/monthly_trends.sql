-- Monthly totals, previous-row comparisons and running totals; the NULL month sorts last.
, monthly as (
    select
        strftime(transaction_date, '%Y-%m') as year_month,
        count(*) as total_transactions,
        sum(amount) as total_spend,
        count(amount) as amounts,
        cast(sum(amount) * 100 as hugeint) as spend_pence,
        count(distinct customer_id) as unique_customers,
        count(*) filter (where is_fraud) as fraud_count,
        coalesce(sum(amount) filter (where is_fraud), 0) as fraud_amount
    from stg_transactions
    group by 1
),
windowed as (
    select *,
        lag(total_spend) over w as prev_spend,
        lag(total_transactions) over w as prev_count,
        sum(total_transactions) over (w rows between unbounded preceding and current row) as cum_count,
        sum(total_spend) over (w rows between unbounded preceding and current row) as cum_spend
    from monthly
    window w as (order by year_month asc nulls last)
),
growth as (
    select *,
        cast((total_spend - prev_spend) * 10000 as hugeint) as spend_n,
        cast(prev_spend * 100 as hugeint) as spend_d,
        cast((total_transactions - prev_count) * 100 as hugeint) as count_n,
        cast(prev_count as hugeint) as count_d
    from windowed
)
select
    year_month,
    cast(total_transactions as bigint) as total_transactions,
    cast(total_spend as double) as total_spend,
    cast(sign(spend_pence) * ((2 * abs(spend_pence) + amounts) // (2 * nullif(amounts, 0))) as double) / 100 as avg_transaction_value,
    cast(unique_customers as bigint) as unique_customers,
    cast(fraud_count as bigint) as fraud_count,
    cast(fraud_amount as double) as fraud_amount,
    cast((2 * 10000 * fraud_count + total_transactions) // (2 * total_transactions) as double) / 100 as fraud_rate_pct,
    cast(prev_spend as double) as prev_month_spend,
    cast(prev_count as bigint) as prev_month_transactions,
    cast(sign(spend_n) * sign(spend_d) * ((200 * abs(spend_n) + abs(spend_d)) // (2 * abs(nullif(spend_d, 0)))) as double) / 100 as spend_growth_pct,
    cast(sign(count_n) * sign(count_d) * ((200 * abs(count_n) + abs(count_d)) // (2 * abs(nullif(count_d, 0)))) as double) / 100 as transaction_growth_pct,
    cast(cum_count as bigint) as cumulative_transactions,
    cast(cum_spend as double) as cumulative_spend
from growth
