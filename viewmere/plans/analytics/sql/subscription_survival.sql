-- uses: clean_users
WITH tenures AS (
    SELECT coalesce(subscription_type, 'unknown') AS plan, is_active,
           if(is_active, TIMESTAMP '2026-01-01', least(last_payment_date, TIMESTAMP '2026-01-01')) AS until,
           floor((epoch_us(until) - epoch_us(join_date)) / 864e8 / 30)::BIGINT AS months
    FROM clean_users
    WHERE is_active OR (NOT is_active AND last_payment_date IS NOT NULL)
),
steps AS (
    SELECT plan AS subscription_type, step.months AS tenure_month,
           count(*) FILTER (tenures.months = step.months AND NOT is_active) AS cancelled,
           count(*) FILTER (tenures.months = step.months AND is_active) AS still_running,
           count(*) AS at_risk
    FROM (SELECT DISTINCT plan, months FROM tenures WHERE months >= 0) step JOIN tenures USING (plan)
    WHERE tenures.months >= step.months
    GROUP BY plan, step.months
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY subscription_type ORDER BY tenure_month) AS survival
FROM steps
