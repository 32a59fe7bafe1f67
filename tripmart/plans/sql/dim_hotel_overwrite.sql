WITH newest AS (
    SELECT DISTINCT * EXCLUDE (extracted_at)
    FROM hotel_extracts
    WHERE extracted_at = (SELECT max(extracted_at) FROM hotel_extracts)
), unchanged AS (
    SELECT * FROM newest INTERSECT SELECT * FROM hotel
)
SELECT rank() OVER (ORDER BY newest.hotel_id) AS hotel_key,
       newest.*,
       earlier.hotel_key AS previous_hotel_key,
       CASE WHEN earlier.hotel_key IS NULL THEN 'new'
            WHEN newest.hotel_id IN (SELECT hotel_id FROM unchanged) THEN 'same'
            ELSE 'changed' END AS change_kind
FROM newest
LEFT JOIN $dim_hotel AS earlier ON earlier.hotel_id = newest.hotel_id
