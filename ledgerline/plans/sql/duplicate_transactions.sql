--standalone
select transaction_id, cast(count(*) as bigint) as raw_rows,
    cast(count(distinct (transaction_id, customer_id, date, time, amount, merchant_category, merchant_name, city,
                         is_fraud, status, loaded_at)) as bigint) as distinct_records,
    coalesce(list_sort(list_distinct(list(status) filter (where status is not null))), []) as statuses,
    min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at
from bank_transactions group by 1 having count(*) > 1
