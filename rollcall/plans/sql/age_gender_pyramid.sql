SELECT CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band,
    count(*) FILTER (gender = 'female') AS n_female, count(*) FILTER (gender = 'male') AS n_male,
    count(*) - n_female - n_male AS n_other, count(*) AS n_users
FROM first_messages GROUP BY age_band
