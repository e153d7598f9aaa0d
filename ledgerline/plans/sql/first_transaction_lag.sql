, g as (
    select customer_id, max(signup_date) as signup_date, min(transaction_date) as first_transaction_date
    from int_customer_transactions group by 1
)
select customer_id, signup_date, first_transaction_date,
    cast(first_transaction_date - signup_date as bigint) as days_to_first
from g
