--standalone
with per_id as (
    select transaction_id,
        min(loaded_at) filter (where lower(status) = 'pending') as first_pending,
        arg_max(lower(status), loaded_at) as final_status,
        max(loaded_at) as last_loaded
    from bank_transactions group by 1
),
r as (
    select *, final_status in ('completed', 'failed') and last_loaded > first_pending as resolved,
        (select min(b.loaded_at) from bank_transactions b
         where b.transaction_id = per_id.transaction_id and lower(b.status) in ('completed', 'failed')
             and b.loaded_at > per_id.first_pending) as resolved_at
    from per_id where first_pending is not null
)
select strftime(first_pending, '%Y-%m') as landing_month, cast(count(*) as bigint) as pending_transactions,
    cast(count(*) filter (where resolved and final_status = 'completed') as bigint) as completed_later,
    cast(count(*) filter (where resolved and final_status = 'failed') as bigint) as failed_later,
    cast(count(*) filter (where not coalesce(resolved, false)) as bigint) as still_pending,
    avg(epoch_us(resolved_at) - epoch_us(first_pending)) filter (where resolved) / 3.6e9 as avg_hours_to_resolve
from r group by 1
