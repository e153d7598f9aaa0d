--marts: category_analysis
select cast(row_number() over (order by total_spend desc nulls last, merchant_category asc nulls last) as bigint)
    as position, merchant_category, total_spend
from mart_category_analysis
