, m as (
    select strftime(transaction_date, '%Y-%m') as year_month, merchant_category, sum(amount) as spend
    from stg_transactions group by 1, 2
),
w as (select *, sum(spend) over (partition by year_month) as month_spend from m),
g as (select *, cast(spend * 10000 as hugeint) as n, cast(month_spend * 100 as hugeint) as d from w)
select year_month, merchant_category, cast(spend as double) as spend, cast(month_spend as double) as month_spend,
    cast(sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(nullif(d, 0)))) as double) / 100 as share_pct
from g
