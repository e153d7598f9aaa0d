--marts: monthly_trends
select cast(row_number() over (order by year_month asc nulls last) as bigint) as position, year_month,
    total_spend, fraud_rate_pct
from mart_monthly_trends
