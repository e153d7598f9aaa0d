--marts: monthly_trends
, m as (
    select year_month, total_spend,
        cast(substr(year_month, 1, 4) as integer) * 12 + cast(substr(year_month, 6, 2) as integer) as idx
    from mart_monthly_trends where year_month is not null
),
j as (
    select a.year_month, a.total_spend, b.total_spend as prior_year_spend,
        cast((a.total_spend - b.total_spend) * 10000 as hugeint) as n, cast(b.total_spend * 100 as hugeint) as d
    from m a left join m b on b.idx = a.idx - 12
)
select year_month, total_spend, prior_year_spend,
    cast(sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(nullif(d, 0)))) as double) / 100 as yoy_growth_pct
from j
