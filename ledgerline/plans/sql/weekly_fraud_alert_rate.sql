-- Alerts: first landed, unfailed record flagged as fraud. Known fraud: flagged in the newest record.
, records as (
    select distinct transaction_id, loaded_at, status, coalesce(lower(is_fraud) = 'true', false) as fraud,
        date_trunc('week', case when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(date as date) end) as week_start
    from bank_transactions
),
alerts as (
    select transaction_id, week_start from records where fraud and status <> 'failed'
    qualify row_number() over (partition by transaction_id order by loaded_at) = 1
),
known as (
    select transaction_id, week_start
    from (select * from records qualify row_number() over (partition by transaction_id order by loaded_at desc) = 1)
    where fraud
),
both_kinds as (
    select week_start, 1 as alert, 0 as known, 0 as alerted from alerts
    union all
    select week_start, 0, 1, case when transaction_id in (select transaction_id from alerts) then 1 else 0 end from known
)
select week_start, sum(alert) as alerts, sum(known) as known_fraud, sum(alerted) as alerted_fraud,
    cast((2 * 10000 * sum(alerted) + sum(known)) // (2 * nullif(sum(known), 0)) as double) / 100 as coverage_pct
from both_kinds group by week_start
