select * from int_customer_transactions
