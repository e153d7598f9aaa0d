, g as (
    select cast(isodow(transaction_date) as integer) as weekday, count(*) as transactions, sum(amount) as spend,
        count(amount) as amounts, cast(sum(amount) * 100 as hugeint) as p
    from stg_transactions group by 1
)
select weekday, cast(transactions as bigint) as transactions, cast(spend as double) as spend,
    cast(sign(p) * ((2 * abs(p) + amounts) // (2 * nullif(amounts, 0))) as double) / 100 as avg_amount
from g
