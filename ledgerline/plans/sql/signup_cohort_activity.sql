, e as (
    select strftime(signup_date, '%Y-%m') as signup_month, strftime(transaction_date, '%Y-%m') as year_month,
        customer_id, amount
    from int_customer_transactions
)
select signup_month, year_month,
    cast((cast(substr(year_month, 1, 4) as integer) * 12 + cast(substr(year_month, 6, 2) as integer))
       - (cast(substr(signup_month, 1, 4) as integer) * 12 + cast(substr(signup_month, 6, 2) as integer)) as integer)
       as months_since_signup,
    cast(count(distinct customer_id) as bigint) as active_customers, cast(count(*) as bigint) as transactions,
    cast(sum(amount) as double) as spend
from e group by 1, 2
