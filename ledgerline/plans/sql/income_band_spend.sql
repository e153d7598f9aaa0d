--marts: customer_segments
, b as (
    select case when annual_income is null then 'unknown' when annual_income < 0 then 'negative'
                when annual_income < 20000 then 'under_20k' when annual_income < 40000 then '20k_40k'
                when annual_income < 60000 then '40k_60k' when annual_income < 80000 then '60k_80k'
                else '80k_plus' end as income_band, total_spend
    from mart_customer_segments
),
g as (
    select income_band, count(*) as customers, sum(total_spend) as total_spend, count(total_spend) as spenders,
        cast(sum(total_spend) * 100 as hugeint) as p
    from b group by 1
)
select income_band, cast(customers as bigint) as customers, total_spend,
    cast(sign(p) * ((2 * abs(p) + spenders) // (2 * nullif(spenders, 0))) as double) / 100 as avg_spend
from g
