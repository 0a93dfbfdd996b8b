SELECT
    customer_id,
    coalesce(sum(usd) FILTER (status = 'COMPLETED'), 0)::DOUBLE AS completed_usd,
    coalesce(sum(usd) FILTER (status = 'PENDING'), 0)::DOUBLE AS pending_usd,
    coalesce(sum(usd) FILTER (status = 'CANCELLED'), 0)::DOUBLE AS cancelled_usd,
    coalesce(sum(usd) FILTER (status = 'SYSTEM_ERROR'), 0)::DOUBLE AS error_usd,
    coalesce(
        sum(usd) FILTER ((status IN ('COMPLETED', 'PENDING', 'CANCELLED', 'SYSTEM_ERROR')) IS NOT TRUE), 0
    )::DOUBLE AS other_usd,
    coalesce(sum(usd) FILTER (status IS DISTINCT FROM 'SYSTEM_ERROR'), 0)::DOUBLE AS business_usd
FROM dim_customers LEFT JOIN facts USING (customer_id)
GROUP BY customer_id
