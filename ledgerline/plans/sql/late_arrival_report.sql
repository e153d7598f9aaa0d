, r as (
    select case when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(date as date) end as d, loaded_at
    from bank_transactions
),
l as (select d, cast(cast(loaded_at as date) - d as bigint) as lag_days from r where d is not null)
select strftime(d, '%Y-%m') as year_month, cast(count(*) as bigint) as records,
    cast(count(*) filter (where lag_days > 2) as bigint) as late_records,
    cast((2 * 10000 * count(*) filter (where lag_days > 2) + count(*)) // (2 * count(*)) as double) / 100 as late_pct,
    cast(max(lag_days) as bigint) as max_lag_days
from l group by 1
