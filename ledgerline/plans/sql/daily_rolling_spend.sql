, d as (
    select transaction_date, count(*) as transactions, coalesce(sum(amount), 0) as spend
    from stg_transactions where transaction_date is not null group by 1
)
select transaction_date, cast(transactions as bigint) as transactions, cast(spend as double) as spend,
    cast(sum(transactions) over w as bigint) as rolling_7d_transactions,
    cast(sum(spend) over w as double) as rolling_7d_spend
from d
window w as (order by transaction_date range between interval 6 days preceding and current row)
