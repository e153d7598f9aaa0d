--marts: fraud_analysis
select merchant_category,
    max(fraud_rate_pct) filter (where account_type = 'current') as "current",
    max(fraud_rate_pct) filter (where account_type = 'savings') as savings,
    max(fraud_rate_pct) filter (where account_type = 'premium') as premium
from mart_fraud_analysis group by 1
