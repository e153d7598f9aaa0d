select transaction_id, customer_id from stg_transactions t
where customer_id is not null and not exists (select 1 from stg_customers c where c.customer_id = t.customer_id)
