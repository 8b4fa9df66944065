SELECT feed, fetch_id, state, capital, reason, count(*) AS copies, body
FROM judged_responses
WHERE reason IS NOT NULL
GROUP BY ALL
