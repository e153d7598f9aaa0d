-- Staged and enriched models over the raw tables bank_transactions and
-- bank_customers, written for DuckDB. Every reference query starts with these.
with stg_transactions as (
    select
        transaction_id,
        customer_id,
        case when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(date as date) end as transaction_date,
        case when regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') then time end as transaction_time,
        try_cast(amount as decimal(10,2)) as amount,
        lower(merchant_category) as merchant_category,
        merchant_name,
        city,
        case lower(is_fraud) when 'true' then true when 'false' then false end as is_fraud,
        lower(status) as status
    from bank_transactions
    where status <> 'failed'
),
stg_customers as (
    select
        customer_id,
        first_name,
        last_name,
        lower(first_name || ' ' || last_name) as full_name,
        lower(email) as email,
        city,
        lower(account_type) as account_type,
        case when regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(signup_date as date) end as signup_date,
        case when regexp_full_match(credit_score, '\s*[+-]?[0-9]+(\.0+)?\s*')
             then try_cast(try_cast(credit_score as decimal(38,0)) as integer) end as credit_score,
        try_cast(annual_income as decimal(12,2)) as annual_income,
        case lower(is_active) when 'true' then true when 'false' then false end as is_active
    from bank_customers
),
int_customer_transactions as (
    select
        t.transaction_id, t.customer_id, t.transaction_date, t.transaction_time, t.amount,
        t.merchant_category, t.merchant_name, t.city as transaction_city, t.is_fraud, t.status,
        c.full_name, c.email, c.account_type, c.credit_score, c.annual_income, c.signup_date,
        c.is_active as customer_is_active,
        cast(t.transaction_date - c.signup_date as bigint) as days_since_signup,
        case when c.credit_score >= 750 then 'excellent'
             when c.credit_score >= 670 then 'good'
             when c.credit_score >= 580 then 'fair'
             else 'poor' end as credit_band
    from stg_transactions t
    join stg_customers c on t.customer_id = c.customer_id
)
