--marts: customer_segments
, v as (select customer_segment, total_spend as x from mart_customer_segments where total_spend is not null),
q as (
    select customer_segment, count(*) as customers, quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as median,
        quantile_cont(x, 0.75) as q3
    from v group by 1
),
w as (
    select q.*, min(x) filter (where x >= q1 - 1.5 * (q3 - q1)) as lower_whisker,
        max(x) filter (where x <= q3 + 1.5 * (q3 - q1)) as upper_whisker
    from q join v using (customer_segment)
    group by all
)
select cast(case w.customer_segment when 'high_value' then 1 when 'mid_value' then 2 when 'low_value' then 3 end as bigint)
    as position, w.customer_segment, cast(w.customers as bigint) as customers, w.q1, w.median, w.q3,
    w.lower_whisker, w.upper_whisker,
    cast(count(*) filter (where v.x < w.lower_whisker or v.x > w.upper_whisker) as bigint) as outliers
from w join v using (customer_segment)
group by all
