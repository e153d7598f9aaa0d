select transaction_id, customer_id, transaction_date, signup_date, days_since_signup
from int_customer_transactions where days_since_signup < 0
