-- The reviews, with NaN as null.
SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM reviews
