--standalone
with r as (
    select transaction_id, loaded_at,
        date is not null and (not regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') or try_cast(date as date) is null) as bad_date,
        time is not null and not regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') as bad_time,
        amount is not null and try_cast(amount as decimal(10,2)) is null as bad_amount,
        is_fraud is not null and lower(is_fraud) not in ('true', 'false') as bad_fraud
    from bank_transactions
)
select transaction_id, loaded_at,
    list_filter(['date', 'time', 'amount', 'is_fraud'], lambda x, i: [bad_date, bad_time, bad_amount, bad_fraud][i]) as reasons
from r where bad_date or bad_time or bad_amount or bad_fraud
