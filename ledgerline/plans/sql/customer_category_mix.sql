select customer_id,
    cast(coalesce(sum(amount) filter (where merchant_category = 'groceries'), 0) as double) as groceries,
    cast(coalesce(sum(amount) filter (where merchant_category = 'eating_out'), 0) as double) as eating_out,
    cast(coalesce(sum(amount) filter (where merchant_category = 'transport'), 0) as double) as transport,
    cast(coalesce(sum(amount) filter (where merchant_category = 'entertainment'), 0) as double) as entertainment,
    cast(coalesce(sum(amount) filter (where merchant_category = 'shopping'), 0) as double) as shopping,
    cast(coalesce(sum(amount) filter (where merchant_category = 'travel'), 0) as double) as travel,
    cast(coalesce(sum(amount) filter (where merchant_category = 'utilities'), 0) as double) as utilities,
    cast(coalesce(sum(amount) filter (where merchant_category = 'healthcare'), 0) as double) as healthcare,
    cast(coalesce(sum(amount) filter (where merchant_category = 'subscriptions'), 0) as double) as subscriptions,
    cast(coalesce(sum(amount) filter (where merchant_category = 'cash_withdrawal'), 0) as double) as cash_withdrawal,
    cast(coalesce(sum(amount) filter (where merchant_category is null or merchant_category not in
        ('groceries', 'eating_out', 'transport', 'entertainment', 'shopping', 'travel', 'utilities',
         'healthcare', 'subscriptions', 'cash_withdrawal')), 0) as double) as other_spend,
    cast(coalesce(sum(amount), 0) as double) as total_spend
from stg_transactions where customer_id is not null group by 1
