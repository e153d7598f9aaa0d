--marts: customer_segments
, g as (
    select spend_decile, count(*) as customers, min(total_spend) as min_spend, max(total_spend) as max_spend,
        sum(total_spend) as total_spend
    from mart_customer_segments group by 1
),
s as (select *, cast(total_spend * 10000 as hugeint) as n, cast(sum(total_spend) over () * 100 as hugeint) as d from g)
select spend_decile, cast(customers as bigint) as customers, min_spend, max_spend, total_spend,
    cast(sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(nullif(d, 0)))) as double) / 100 as share_pct
from s
