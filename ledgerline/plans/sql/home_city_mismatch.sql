, p as (
    select t.customer_id, t.city as tcity, c.city as hcity
    from stg_transactions t join stg_customers c on t.customer_id = c.customer_id
),
g as (
    select customer_id, count(*) as transactions,
        count(*) filter (where tcity is not null and hcity is not null and tcity <> hcity) as away
    from p group by 1
)
select customer_id, cast(transactions as bigint) as transactions, cast(away as bigint) as away_transactions,
    cast((2 * 10000 * away + transactions) // (2 * transactions) as double) / 100 as away_pct
from g
