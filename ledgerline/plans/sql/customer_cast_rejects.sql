--standalone
with r as (
    select customer_id,
        signup_date is not null and (not regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') or try_cast(signup_date as date) is null) as bad_signup,
        credit_score is not null and not regexp_full_match(credit_score, '\s*[+-]?[0-9]+(\.0+)?\s*') as bad_score,
        annual_income is not null and try_cast(annual_income as decimal(12,2)) is null as bad_income,
        is_active is not null and lower(is_active) not in ('true', 'false') as bad_active
    from bank_customers
)
select customer_id,
    list_filter(['signup_date', 'credit_score', 'annual_income', 'is_active'],
                lambda x, i: [bad_signup, bad_score, bad_income, bad_active][i]) as reasons
from r where bad_signup or bad_score or bad_income or bad_active
