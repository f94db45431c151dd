-- uses: dated_meetings
SELECT
    site_id,
    utc_hour::INTEGER AS utc_hour,
    count(*) FILTER (hour(utc) = utc_hour AND isodow(utc) = 1) AS monday,
    count(*) FILTER (hour(utc) = utc_hour AND isodow(utc) = 2) AS tuesday,
    count(*) FILTER (hour(utc) = utc_hour AND isodow(utc) = 3) AS wednesday,
    count(*) FILTER (hour(utc) = utc_hour AND isodow(utc) = 4) AS thursday,
    count(*) FILTER (hour(utc) = utc_hour AND isodow(utc) = 5) AS friday,
    count(*) FILTER (hour(utc) = utc_hour AND isodow(utc) = 6) AS saturday,
    count(*) FILTER (hour(utc) = utc_hour AND isodow(utc) = 7) AS sunday
FROM (SELECT site_id, timezone('UTC', next_occurrence) AS utc FROM dated_meetings), range(24) h(utc_hour)
GROUP BY ALL
