--standalone
select transaction_id, customer_id, date, time, amount, merchant_category, merchant_name, city, is_fraud, status
from bank_transactions
