, m as (
    select merchant_category, strftime(transaction_date, '%Y-%m') as year_month,
        count(*) as transactions, sum(amount) as spend
    from stg_transactions group by 1, 2
),
w as (
    select *, lag(spend) over (partition by merchant_category order by year_month asc nulls last) as prev_spend,
        sum(spend) over (partition by merchant_category order by year_month asc nulls last
                         rows between unbounded preceding and current row) as cum
    from m
),
g as (select *, cast((spend - prev_spend) * 10000 as hugeint) as n, cast(prev_spend * 100 as hugeint) as d from w)
select merchant_category, year_month, cast(transactions as bigint) as transactions, cast(spend as double) as spend,
    cast(prev_spend as double) as prev_spend,
    cast(sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(nullif(d, 0)))) as double) / 100 as spend_growth_pct,
    cast(cum as double) as cumulative_spend
from g
