--marts: customer_segments
, base as (
    select customer_id, cast((select max(transaction_date) from stg_transactions) - last_transaction_date as bigint)
        as recency_days, total_transactions as frequency, total_spend as monetary
    from mart_customer_segments where last_transaction_date is not null and total_spend is not null
),
s as (
    select *, 6 - ntile(5) over (order by recency_days asc, customer_id) as r,
        6 - ntile(5) over (order by frequency desc, customer_id) as f,
        6 - ntile(5) over (order by monetary desc, customer_id) as m
    from base
)
select customer_id, recency_days, frequency, monetary, cast(r as integer) as r_score, cast(f as integer) as f_score,
    cast(m as integer) as m_score, cast(r as varchar) || cast(f as varchar) || cast(m as varchar) as rfm_cell
from s
