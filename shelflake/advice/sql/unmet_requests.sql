-- Per requested category, the requests that the current offers cannot answer, by reason.
-- uses: current_offers, request_limits
WITH outcomes AS (
    SELECT
        category,
        count(title) AS offered,
        count(*) FILTER (price <= budget) AS affordable,
        count(*) FILTER (price <= budget AND rating >= min_rating) AS suitable
    FROM request_limits
    LEFT JOIN (FROM current_offers WHERE reviews > 0 AND rating <= 5) USING (category)
    GROUP BY request_id, category
)
SELECT
    category,
    count(*) AS requests,
    count(*) FILTER (offered = 0) AS nothing_offered,
    count(*) FILTER (offered > 0 AND affordable = 0) AS budget_too_low,
    count(*) FILTER (affordable > 0 AND suitable = 0) AS rating_too_high,
    count(*) FILTER (suitable = 0) / count(*) AS unmet_share
FROM outcomes
GROUP BY category
