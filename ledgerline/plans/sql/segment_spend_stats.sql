--marts: customer_segments
select cast(case customer_segment when 'high_value' then 1 when 'mid_value' then 2 when 'low_value' then 3 end as bigint)
    as position, customer_segment, sum(total_spend) / count(total_spend) as mean_spend,
    quantile_cont(total_spend, 0.5) as median_spend
from mart_customer_segments where total_spend is not null group by customer_segment
