--standalone
-- The newest record of every transaction, once among the records landed before each month's close and once among all.
with records as (
    select distinct transaction_id, loaded_at, status,
        case when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(date as date) end as day,
        try_cast(amount as decimal(10,2)) as amount
    from bank_transactions
),
months as (
    select distinct date_trunc('month', day) as month, date_trunc('month', day) + interval 1 month as close
    from records where day is not null
),
closed as (
    select month, count(*) as n, coalesce(sum(amount), 0) as spend
    from (
        select m.month, r.day, r.status, r.amount
        from months m join records r on r.loaded_at < m.close
        qualify row_number() over (partition by m.month, r.transaction_id order by r.loaded_at desc) = 1
    )
    where status <> 'failed' and date_trunc('month', day) = month
    group by month
),
latest as (
    select date_trunc('month', day) as month, count(*) as n, coalesce(sum(amount), 0) as spend
    from (select * from records qualify row_number() over (partition by transaction_id order by loaded_at desc) = 1)
    where status <> 'failed' and day is not null
    group by 1
)
select
    strftime(month, '%Y-%m') as year_month,
    coalesce(c.n, 0) as closed_transactions,
    cast(coalesce(c.spend, 0) as double) as closed_spend,
    coalesce(l.n, 0) as current_transactions,
    cast(coalesce(l.spend, 0) as double) as current_spend,
    cast(coalesce(l.spend, 0) - coalesce(c.spend, 0) as double) as spend_change,
    round(cast(100 * (coalesce(l.spend, 0) - coalesce(c.spend, 0)) as double) / nullif(cast(c.spend as double), 0), 2) as change_pct
from closed c full join latest l using (month)
