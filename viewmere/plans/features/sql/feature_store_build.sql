-- uses: scale_standard, temporal_features, one_hot_encode
WITH scaled_times AS (
    SELECT user_id,
           (COLUMNS(* EXCLUDE user_id) - avg(COLUMNS(* EXCLUDE user_id)) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE user_id)) OVER (), 0), 1) AS "\0"
    FROM temporal_features
)
SELECT * EXCLUDE (flags),
       age * monthly_spend AS age_x_monthly_spend,
       age * household_size AS age_x_household_size,
       age * subscription_length_days AS age_x_subscription_length_days,
       age * days_since_last_payment AS age_x_days_since_last_payment,
       age * join_month AS age_x_join_month,
       age * join_day_of_week AS age_x_join_day_of_week,
       age * join_quarter AS age_x_join_quarter,
       monthly_spend * household_size AS monthly_spend_x_household_size,
       monthly_spend * subscription_length_days AS monthly_spend_x_subscription_length_days,
       monthly_spend * days_since_last_payment AS monthly_spend_x_days_since_last_payment,
       monthly_spend * join_month AS monthly_spend_x_join_month,
       monthly_spend * join_day_of_week AS monthly_spend_x_join_day_of_week,
       monthly_spend * join_quarter AS monthly_spend_x_join_quarter,
       household_size * subscription_length_days AS household_size_x_subscription_length_days,
       household_size * days_since_last_payment AS household_size_x_days_since_last_payment,
       household_size * join_month AS household_size_x_join_month,
       household_size * join_day_of_week AS household_size_x_join_day_of_week,
       household_size * join_quarter AS household_size_x_join_quarter,
       subscription_length_days * days_since_last_payment AS subscription_length_days_x_days_since_last_payment,
       subscription_length_days * join_month AS subscription_length_days_x_join_month,
       subscription_length_days * join_day_of_week AS subscription_length_days_x_join_day_of_week,
       subscription_length_days * join_quarter AS subscription_length_days_x_join_quarter,
       days_since_last_payment * join_month AS days_since_last_payment_x_join_month,
       days_since_last_payment * join_day_of_week AS days_since_last_payment_x_join_day_of_week,
       days_since_last_payment * join_quarter AS days_since_last_payment_x_join_quarter,
       join_month * join_day_of_week AS join_month_x_join_day_of_week,
       join_month * join_quarter AS join_month_x_join_quarter,
       join_day_of_week * join_quarter AS join_day_of_week_x_join_quarter
FROM one_hot_encode JOIN scale_standard USING (user_id) JOIN scaled_times USING (user_id)
