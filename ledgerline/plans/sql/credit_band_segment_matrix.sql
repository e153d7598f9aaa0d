--marts: customer_segments
select credit_band, customer_segment, cast(count(*) as bigint) as customers, sum(total_spend) as total_spend
from mart_customer_segments group by 1, 2
