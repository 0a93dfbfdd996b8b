-- The winning correction of each rate key.
SELECT currency, read_date(date) AS rate_date, rate_to_usd AS rate
FROM rate_corrections
WHERE currency <> '' AND rate_date IS NOT NULL AND rate_to_usd > 0 AND NOT isnan(rate_to_usd)
QUALIFY row_number() OVER (
    PARTITION BY currency, rate_date ORDER BY published_at DESC, correction_id DESC
) = 1
