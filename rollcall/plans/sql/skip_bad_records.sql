SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS n_responses FROM responses GROUP BY outcome
