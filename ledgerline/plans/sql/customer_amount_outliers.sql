, k as (select transaction_id, customer_id, amount from stg_transactions where customer_id is not null and amount is not null),
s as (
    select customer_id, count(*) as n, cast(sum(amount) as double) / count(*) as customer_mean,
        stddev_pop(cast(amount as double)) as customer_stddev
    from k group by 1
)
select k.transaction_id, k.customer_id, cast(k.amount as double) as amount, s.customer_mean, s.customer_stddev
from k join s on k.customer_id = s.customer_id
where s.n >= 5 and cast(k.amount as double) > s.customer_mean + 3 * s.customer_stddev
