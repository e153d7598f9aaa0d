select customer_id, strftime(transaction_date, '%Y-%m') as year_month,
    cast(count(*) as bigint) as transactions, cast(sum(amount) as double) as spend,
    cast(count(*) filter (where is_fraud) as bigint) as fraud_count
from stg_transactions where customer_id is not null group by 1, 2
