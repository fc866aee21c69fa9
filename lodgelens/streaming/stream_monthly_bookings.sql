-- uses: stream_review_ingest
SELECT city, date_trunc('month', date)::DATE AS month_start, count(*) AS bookings,
       sum(price * 3 / 7e-1) AS money_spent
FROM stream_review_ingest
WHERE city IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
