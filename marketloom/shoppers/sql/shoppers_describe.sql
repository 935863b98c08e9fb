WITH padded AS (
    SELECT *, 1 AS weight FROM shoppers UNION ALL BY NAME SELECT 0 AS weight
), numbers AS (
    SELECT weight,
           unnest(['customer_id', 'age', 'purchase_amount_usd', 'review_rating',
                   'previous_purchases']) AS column_name,
           unnest([customer_id, age, purchase_amount_usd,
                   if(isnan(review_rating), NULL, review_rating), previous_purchases]::DOUBLE[]) AS v
    FROM padded
), labels AS (
    SELECT weight,
           unnest(['gender', 'item_purchased', 'category', 'subscription_status', 'shipping_type',
                   'discount_applied', 'promo_code_used', 'frequency_of_purchases']) AS column_name,
           unnest([gender, item_purchased, category, subscription_status, shipping_type,
                   discount_applied, promo_code_used, frequency_of_purchases]) AS v
    FROM padded
)
SELECT column_name, count(v) AS n, sum(weight) - count(v) AS nulls, count(DISTINCT v) AS n_unique,
       any_value(v ORDER BY alike DESC, v) AS top_value, nullif(max(alike), 0) AS top_freq
FROM (SELECT *, count(v) OVER (PARTITION BY column_name, v) AS alike FROM labels)
GROUP BY ALL
UNION ALL BY NAME
SELECT column_name, count(v) AS n, sum(weight) - count(v) AS nulls, avg(v) AS mean,
       stddev_samp(v - lowest) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT *, min(v) OVER (PARTITION BY column_name) AS lowest FROM numbers)
GROUP BY ALL
