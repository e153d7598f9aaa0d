--standalone
with newest as (
    select * from (select distinct * from bank_transactions)
    qualify row_number() over (partition by transaction_id order by loaded_at desc) = 1
),
complete as (
    select year(day) as year, lower(merchant_category) as merchant_category, try_cast(amount as decimal(10,2)) as amount, lower(is_fraud) = 'true' as is_fraud
    from (select *, case when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(date as date) end as day from newest)
    where status <> 'failed' and day is not null and merchant_category is not null and lower(is_fraud) in ('true', 'false')
        and try_cast(amount as decimal(10,2)) is not null
),
scores as (
    select l.merchant_category, l.amount, 2 * count(*) filter (t.is_fraud and t.amount >= l.amount)
        / (count(*) filter (t.amount >= l.amount) + count(*) filter (t.is_fraud)) as score
    from (select distinct merchant_category, amount from complete where year = 2023) l
    join complete t on t.year = 2023 and t.merchant_category = l.merchant_category
    group by all having count(*) filter (t.is_fraud) > 0
),
limits as (
    select merchant_category, amount as alert_limit from scores
    qualify row_number() over (partition by merchant_category order by score desc, amount desc) = 1
),
figures as (
    select merchant_category, alert_limit, count(*) filter (amount >= alert_limit) as alerts, count(*) filter (is_fraud) as fraud,
        count(*) filter (is_fraud and amount >= alert_limit) as caught
    from limits left join (select * from complete where year = 2024) using (merchant_category)
    group by all
)
select *, round(100 * caught / nullif(alerts, 0), 2) as precision_pct, round(100 * caught / nullif(fraud, 0), 2) as recall_pct from figures
