WITH registrations AS (SELECT id, date_trunc('month', registered_at)::DATE AS reg_month FROM users),
calendar AS (
    SELECT unnest(generate_series(min(reg_month), max(reg_month), INTERVAL 1 MONTH))::DATE AS reg_month
    FROM registrations
)
SELECT reg_month, count(id) AS n_users, (sum(n_users) OVER (ORDER BY reg_month))::BIGINT AS total_users,
    n_users / nullif(lag(n_users, 12) OVER (ORDER BY reg_month), 0) AS yearly_ratio
FROM calendar LEFT JOIN registrations USING (reg_month)
GROUP BY reg_month
