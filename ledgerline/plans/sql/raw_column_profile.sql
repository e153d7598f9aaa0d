--standalone
-- One row per raw text column: nulls, distinct values, extremes (by code point) and longest value.
select 'bank_transactions' as table_name, 'transaction_id' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where transaction_id is null) as bigint) as null_count, cast(count(distinct transaction_id) as bigint) as distinct_count,
    min(transaction_id) as min_value, max(transaction_id) as max_value, cast(max(length(transaction_id)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'customer_id' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where customer_id is null) as bigint) as null_count, cast(count(distinct customer_id) as bigint) as distinct_count,
    min(customer_id) as min_value, max(customer_id) as max_value, cast(max(length(customer_id)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'date' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where date is null) as bigint) as null_count, cast(count(distinct date) as bigint) as distinct_count,
    min(date) as min_value, max(date) as max_value, cast(max(length(date)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'time' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where time is null) as bigint) as null_count, cast(count(distinct time) as bigint) as distinct_count,
    min(time) as min_value, max(time) as max_value, cast(max(length(time)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'amount' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where amount is null) as bigint) as null_count, cast(count(distinct amount) as bigint) as distinct_count,
    min(amount) as min_value, max(amount) as max_value, cast(max(length(amount)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'merchant_category' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where merchant_category is null) as bigint) as null_count, cast(count(distinct merchant_category) as bigint) as distinct_count,
    min(merchant_category) as min_value, max(merchant_category) as max_value, cast(max(length(merchant_category)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'merchant_name' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where merchant_name is null) as bigint) as null_count, cast(count(distinct merchant_name) as bigint) as distinct_count,
    min(merchant_name) as min_value, max(merchant_name) as max_value, cast(max(length(merchant_name)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'city' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where city is null) as bigint) as null_count, cast(count(distinct city) as bigint) as distinct_count,
    min(city) as min_value, max(city) as max_value, cast(max(length(city)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'is_fraud' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where is_fraud is null) as bigint) as null_count, cast(count(distinct is_fraud) as bigint) as distinct_count,
    min(is_fraud) as min_value, max(is_fraud) as max_value, cast(max(length(is_fraud)) as integer) as max_length
from bank_transactions
union all
select 'bank_transactions' as table_name, 'status' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where status is null) as bigint) as null_count, cast(count(distinct status) as bigint) as distinct_count,
    min(status) as min_value, max(status) as max_value, cast(max(length(status)) as integer) as max_length
from bank_transactions
union all
select 'bank_customers' as table_name, 'customer_id' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where customer_id is null) as bigint) as null_count, cast(count(distinct customer_id) as bigint) as distinct_count,
    min(customer_id) as min_value, max(customer_id) as max_value, cast(max(length(customer_id)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'first_name' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where first_name is null) as bigint) as null_count, cast(count(distinct first_name) as bigint) as distinct_count,
    min(first_name) as min_value, max(first_name) as max_value, cast(max(length(first_name)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'last_name' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where last_name is null) as bigint) as null_count, cast(count(distinct last_name) as bigint) as distinct_count,
    min(last_name) as min_value, max(last_name) as max_value, cast(max(length(last_name)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'email' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where email is null) as bigint) as null_count, cast(count(distinct email) as bigint) as distinct_count,
    min(email) as min_value, max(email) as max_value, cast(max(length(email)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'city' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where city is null) as bigint) as null_count, cast(count(distinct city) as bigint) as distinct_count,
    min(city) as min_value, max(city) as max_value, cast(max(length(city)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'account_type' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where account_type is null) as bigint) as null_count, cast(count(distinct account_type) as bigint) as distinct_count,
    min(account_type) as min_value, max(account_type) as max_value, cast(max(length(account_type)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'signup_date' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where signup_date is null) as bigint) as null_count, cast(count(distinct signup_date) as bigint) as distinct_count,
    min(signup_date) as min_value, max(signup_date) as max_value, cast(max(length(signup_date)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'credit_score' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where credit_score is null) as bigint) as null_count, cast(count(distinct credit_score) as bigint) as distinct_count,
    min(credit_score) as min_value, max(credit_score) as max_value, cast(max(length(credit_score)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'annual_income' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where annual_income is null) as bigint) as null_count, cast(count(distinct annual_income) as bigint) as distinct_count,
    min(annual_income) as min_value, max(annual_income) as max_value, cast(max(length(annual_income)) as integer) as max_length
from bank_customers
union all
select 'bank_customers' as table_name, 'is_active' as column_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where is_active is null) as bigint) as null_count, cast(count(distinct is_active) as bigint) as distinct_count,
    min(is_active) as min_value, max(is_active) as max_value, cast(max(length(is_active)) as integer) as max_length
from bank_customers
