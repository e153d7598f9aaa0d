select * from stg_transactions
