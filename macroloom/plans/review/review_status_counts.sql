SELECT run_id, count(*) AS total,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'rejected') AS rejected,
    total - pending - accepted - rejected AS other,
    pending = 0 AS done
FROM review_queue_build
GROUP BY run_id
