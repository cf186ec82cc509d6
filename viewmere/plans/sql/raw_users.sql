-- The exported accounts, with NaN as null.
SELECT * REPLACE (
    if(isnan(age), NULL, age) AS age,
    if(isnan(monthly_spend), NULL, monthly_spend) AS monthly_spend
)
FROM users
