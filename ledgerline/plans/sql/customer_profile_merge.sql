select customer_id, max(first_name) as first_name, max(last_name) as last_name, max(full_name) as full_name,
    max(email) as email, max(city) as city, max(account_type) as account_type, max(signup_date) as signup_date,
    max(credit_score) as credit_score, cast(max(annual_income) as double) as annual_income,
    max(is_active) as is_active, cast(count(*) as bigint) as records
from stg_customers group by 1
