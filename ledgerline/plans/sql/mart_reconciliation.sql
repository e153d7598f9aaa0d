--marts: category_analysis monthly_trends customer_segments fraud_analysis
, f as (
    select
        coalesce((select sum(total_spend) from mart_category_analysis), 0) as cs,
        coalesce((select sum(total_transactions) from mart_category_analysis), 0) as cr,
        coalesce((select sum(total_spend) from mart_monthly_trends), 0) as ms,
        coalesce((select sum(total_transactions) from mart_monthly_trends), 0) as mr,
        coalesce((select sum(total_spend) from mart_customer_segments), 0) as ss,
        coalesce((select sum(total_amount) from mart_fraud_analysis), 0) as fs,
        coalesce((select cumulative_spend from mart_monthly_trends order by year_month desc nulls first limit 1), 0) as lc
)
select * from (
    select 'category_vs_monthly_spend' as check_name, cast(cs as double) as left_value, cast(ms as double) as right_value, round(cs, 2) = round(ms, 2) as matches from f
    union all select 'category_vs_monthly_rows', cast(cr as double), cast(mr as double), cr = mr from f
    union all select 'segments_vs_fraud_spend', cast(ss as double), cast(fs as double), round(ss, 2) = round(fs, 2) from f
    union all select 'staged_vs_enriched_spend', cast(ms as double), cast(ss as double), round(ms, 2) = round(ss, 2) from f
    union all select 'cumulative_vs_total_spend', cast(lc as double), cast(ms as double), round(lc, 2) = round(ms, 2) from f
)
