SELECT concat_ws(',',
        CASE WHEN grouping(gender) = 0 THEN 'gender' END,
        CASE WHEN grouping(reg_year) = 0 THEN 'reg_year' END,
        CASE WHEN grouping(country) = 0 THEN 'country' END
    ) AS grouped_by,
    gender, reg_year, country, count(*) AS n_users
FROM users GROUP BY CUBE (gender, reg_year, country)
