--marts: category_analysis
select cast(row_number() over (order by fraud_rate_pct asc nulls last, merchant_category asc nulls last) as bigint)
    as position, merchant_category, fraud_rate_pct
from mart_category_analysis
