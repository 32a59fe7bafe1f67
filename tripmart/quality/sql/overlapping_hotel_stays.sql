WITH stays AS (
    SELECT trip_id, customer_id, check_in_date, check_out_date
    FROM hotel_bookings
    WHERE check_out_date > check_in_date
)
SELECT stay.*, count(*) AS overlapping_stays
FROM stays stay
JOIN stays other
  ON other.customer_id = stay.customer_id
 AND other.trip_id <> stay.trip_id
 AND other.check_in_date < stay.check_out_date
 AND stay.check_in_date < other.check_out_date
GROUP BY ALL
