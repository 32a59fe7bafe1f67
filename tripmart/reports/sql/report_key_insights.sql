WITH months AS (
    SELECT printf('%04d-%02d', year, month) AS label, NULL AS detail, total_bookings, avg_ticket_price
    FROM $report_monthly_price
    WHERE avg_ticket_price IS NOT NULL
)
(SELECT 'top_airline' AS insight, airline_name AS subject, country AS detail, total_bookings, avg_price AS amount
 FROM $report_top_airlines
 ORDER BY total_bookings DESC, airline_name, country LIMIT 1)
UNION ALL
(SELECT 'top_route', * FROM $report_top_routes
 ORDER BY total_flights DESC, source_city, destination_city LIMIT 1)
UNION ALL
(SELECT 'top_hotel', hotel_name, city, total_bookings, total_revenue FROM $report_top_hotels
 ORDER BY total_revenue DESC NULLS LAST, hotel_name, city, country, hotel_score LIMIT 1)
UNION ALL
(SELECT 'travel_class', travel_class, NULL, total_bookings, avg_price FROM $report_travel_class)
UNION ALL
(SELECT 'cheapest_month', * FROM months ORDER BY avg_ticket_price, label LIMIT 1)
UNION ALL
(SELECT 'dearest_month', * FROM months ORDER BY avg_ticket_price DESC, label LIMIT 1)
