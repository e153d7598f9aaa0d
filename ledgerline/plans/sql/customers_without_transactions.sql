select customer_id, cast(count(*) as bigint) as records, max(is_active) as is_active
from stg_customers
where customer_id not in (select customer_id from int_customer_transactions)
group by 1
