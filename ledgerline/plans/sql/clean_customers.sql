select * from stg_customers
