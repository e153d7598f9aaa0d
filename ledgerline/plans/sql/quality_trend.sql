--standalone
-- Every stored check result beside the nearest earlier finished result of the same rule.
with results as (
    select distinct run_id, rule_id, checked_at, model_name, column_name, check_name, failures from quality_history
)
select *, failures - previous_failures as change
from (
    select *,
        last_value(failures ignore nulls) over (
            partition by rule_id order by checked_at, run_id rows between unbounded preceding and 1 preceding
        ) as previous_failures
    from results
)
