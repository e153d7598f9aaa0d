select merchant_category,
    cast(sum(amount) filter (where account_type = 'current') as double) as current_spend,
    cast(sum(amount) filter (where account_type = 'savings') as double) as savings_spend,
    cast(sum(amount) filter (where account_type = 'premium') as double) as premium_spend,
    cast(sum(amount) filter (where account_type is null or account_type not in ('current', 'savings', 'premium')) as double)
        as other_spend
from int_customer_transactions group by 1
