--marts: customer_segments
, c as (select customer_segment, count(*) as customers from mart_customer_segments group by 1)
select cast(case customer_segment when 'high_value' then 1 when 'mid_value' then 2 when 'low_value' then 3 end as bigint)
    as position, customer_segment, cast(customers as bigint) as customers,
    customers * 100.0 / sum(customers) over () as share_pct
from c
