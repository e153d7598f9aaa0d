, d as (
    select customer_id, transaction_date, count(*) as n
    from stg_transactions where customer_id is not null and transaction_date is not null group by 1, 2
),
l as (
    select *, transaction_date - lag(transaction_date) over (partition by customer_id order by transaction_date) as gap
    from d
)
select customer_id, cast(sum(n) as bigint) as dated_transactions, cast(count(*) as bigint) as active_dates,
    cast(max(gap) as bigint) as max_gap_days,
    case when count(*) > 1 then cast(max(transaction_date) - min(transaction_date) as double) / (count(*) - 1) end
        as mean_gap_days
from l group by 1
