, t as (select customer_id, sum(amount) as total_spend from int_customer_transactions group by 1)
select customer_id, cast(total_spend as double) as total_spend,
    cast(ntile(10) over (order by total_spend desc nulls last, customer_id) as bigint) as spend_decile
from t
