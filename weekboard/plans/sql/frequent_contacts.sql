-- uses: listings
SELECT feedback_email, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM listings
WHERE feedback_email IS NOT NULL
GROUP BY feedback_email
QUALIFY estimated_count * 500 >= total_count
