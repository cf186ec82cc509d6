-- The exported catalogue, with NaN as null.
SELECT * REPLACE (
    if(isnan(duration_minutes), NULL, duration_minutes) AS duration_minutes,
    if(isnan(imdb_rating), NULL, imdb_rating) AS imdb_rating,
    if(isnan(production_budget), NULL, production_budget) AS production_budget,
    if(isnan(box_office_revenue), NULL, box_office_revenue) AS box_office_revenue
)
FROM movies
