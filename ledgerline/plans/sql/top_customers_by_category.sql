, m as (
    select merchant_category, customer_id, sum(amount) as spend, count(*) as transactions
    from stg_transactions where merchant_category is not null and customer_id is not null group by 1, 2
),
r as (
    select *, row_number() over (partition by merchant_category order by spend desc nulls last, customer_id) as rank
    from m
)
select merchant_category, cast(rank as integer) as rank, customer_id, cast(spend as double) as spend,
    cast(transactions as bigint) as transactions
from r where rank <= 5
