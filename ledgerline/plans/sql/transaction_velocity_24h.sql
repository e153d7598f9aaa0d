, t as (
    select transaction_id, customer_id, cast(transaction_date + cast(transaction_time as time) as timestamp) as event_time,
        amount, epoch(cast(transaction_date + cast(transaction_time as time) as timestamp)) as epoch_s
    from stg_transactions
    where customer_id is not null and transaction_date is not null and transaction_time is not null
)
select transaction_id, customer_id, event_time,
    cast(count(*) over w as bigint) as txn_count_24h,
    cast(coalesce(sum(amount) over w, 0) as double) as spend_24h
from t
window w as (partition by customer_id order by epoch_s range between 86400 preceding and current row)
