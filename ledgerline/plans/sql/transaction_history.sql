--standalone
with compared as (
    select *, lag(row(customer_id, date, time, amount, merchant_category, merchant_name, city, is_fraud, status)) over by_time as before,
        row_number() over by_time as place
    from (select distinct * from bank_transactions)
    window by_time as (partition by transaction_id order by loaded_at)
),
opened as (
    select * from compared
    where place = 1 or before is distinct from row(customer_id, date, time, amount, merchant_category, merchant_name, city, is_fraud, status)
)
select transaction_id, row_number() over by_time as version, loaded_at as valid_from, lead(loaded_at) over by_time as valid_to,
    customer_id, date, time, amount, merchant_category, merchant_name, city, is_fraud, status
from opened
window by_time as (partition by transaction_id order by loaded_at)
