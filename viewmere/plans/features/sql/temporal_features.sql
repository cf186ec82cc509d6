-- uses: clean_users
SELECT user_id,
       floor((epoch_us(last_payment_date) - epoch_us(join_date)) / 864e8)::BIGINT AS subscription_length_days,
       floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(last_payment_date)) / 864e8)::BIGINT
           AS days_since_last_payment,
       month(join_date)::INTEGER AS join_month,
       (isodow(join_date) - 1)::INTEGER AS join_day_of_week,
       quarter(join_date)::INTEGER AS join_quarter
FROM clean_users
