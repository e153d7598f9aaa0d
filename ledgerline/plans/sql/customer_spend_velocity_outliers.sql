-- Customers whose largest 24-hour spend is over twenty times the median of their daily spend.
, newest as (
    select * from (select distinct * from bank_transactions)
    qualify row_number() over (partition by transaction_id order by loaded_at desc) = 1
),
timed as (
    select customer_id, day, coalesce(amount, 0) as amount, cast(day + cast(time as time) as timestamp) as event_time
    from (
        select customer_id, time, try_cast(amount as decimal(10,2)) as amount,
            case when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(date as date) end as day
        from newest
        where status <> 'failed' and customer_id is not null
            and regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    )
    where day is not null
),
day_spans as (
    select customer_id, event_time, sum(amount) over (
        partition by customer_id order by event_time range between interval 24 hours preceding and current row
    ) as spend
    from timed
),
peaks as (
    select customer_id, spend as peak_24h_spend, event_time as peak_at from day_spans
    qualify row_number() over (partition by customer_id order by spend desc, event_time) = 1
),
medians as (
    select customer_id, median(pence) as pence
    from (select customer_id, day, cast(sum(amount) * 100 as bigint) as pence from timed group by 1, 2)
    group by 1
)
select customer_id, cast(peak_24h_spend as double) as peak_24h_spend, peak_at, pence / 100 as median_daily_spend
from peaks join medians using (customer_id)
where cast(peak_24h_spend * 100 as bigint) > 20 * pence
