--standalone
with newest as (
    select * from (select distinct * from bank_transactions)
    qualify row_number() over (partition by transaction_id order by loaded_at desc) = 1
),
timed as (
    select transaction_id, customer_id, cast(day + cast(time as time) as timestamp) as event_time, try_cast(amount as decimal(10,2)) as amount,
        merchant_name, case lower(is_fraud) when 'true' then true when 'false' then false end as is_fraud
    from (select *, case when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(date as date) end as day from newest)
    where status <> 'failed' and customer_id is not null and day is not null
        and regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
seconds as (
    select customer_id, event_time, count(*) as n, sum(amount) as spend, count(amount) as amounts from timed group by all
),
earlier as (
    select customer_id, event_time, sum(n) over past as n, sum(spend) over past as spend, sum(amounts) over past as amounts,
        lag(event_time) over (partition by customer_id order by event_time) as last
    from seconds
    window past as (partition by customer_id order by event_time rows between unbounded preceding and 1 preceding)
)
select transaction_id, t.customer_id, t.event_time, t.amount, is_fraud, cast(coalesce(n, 0) as bigint) as prior_transactions,
    case when amounts > 0 then cast(spend as double) / amounts end as prior_mean_amount,
    date_diff('second', last, t.event_time) as seconds_since_previous,
    case when merchant_name is not null then min(t.event_time) over (partition by t.customer_id, merchant_name) < t.event_time end as known_merchant
from timed t join earlier e on t.customer_id = e.customer_id and t.event_time = e.event_time
