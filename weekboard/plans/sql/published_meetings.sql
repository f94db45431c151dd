WITH documents AS (
    SELECT file_name[:-6] AS site_id, try_cast(body AS JSON) AS doc
    FROM site_files
    WHERE ends_with(file_name, '.json') AND NOT EXISTS (
        SELECT * FROM json_tree(try_cast(body AS JSON))
        WHERE type <> 'NULL' AND regexp_replace(type, 'U?BIGINT', 'DOUBLE') <> CASE
            WHEN fullkey = '$.meetings' THEN 'ARRAY'
            WHEN regexp_full_match(fullkey, '\$\.(metadata|meetings\[\d+\]'
                '(\.connectionDetails|\.metadata(\.restrictions)?)?)') THEN 'OBJECT'
            WHEN regexp_full_match(fullkey, '\$\.meetings\[\d+\]\.durationMinutes') THEN 'DOUBLE'
            WHEN regexp_full_match(fullkey, '\$\.meetings\[\d+\]\.(metadata\.restrictions\.openMeeting'
                '|connectionDetails\.mustContactForConnectionInfo)') THEN 'BOOLEAN'
            WHEN regexp_full_match(fullkey, '\$\.(metadata\.(scheduleType|generatedAt)|meetings\[\d+\]'
                '\.(name|nextOccurrence|contactInfo|feedbackEmail|notes|participantCount'
                '|connectionDetails\.(platform|meetingId|password|joinUrl)'
                '|metadata\.(hostLocation|language|restrictions\.gender)))') THEN 'VARCHAR'
        END
    )
)
SELECT
    site_id,
    position,
    try_cast(regexp_extract(generated, '^[\d-]{10}T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
        AS generated_at,
    meeting ->> 'name' AS name,
    try_cast(regexp_extract(meeting ->> 'nextOccurrence', '^[\d-]{10}T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
        AS next_occurrence,
    meeting ->> '$.connectionDetails.platform' AS platform,
    meeting ->> '$.connectionDetails.meetingId' AS meeting_id,
    meeting ->> 'feedbackEmail' AS feedback_email,
    try_cast(meeting ->> '$.metadata.restrictions.openMeeting' AS BOOLEAN) AS open_meeting,
    meeting ->> '$.metadata.restrictions.gender' AS gender,
    coalesce(next_occurrence < TIMESTAMPTZ '2024-01-10 13:30:00Z', false) AS expired
FROM (
    SELECT
        site_id,
        doc ->> '$.metadata.generatedAt' AS generated,
        generate_subscripts(doc -> '$.meetings[*]', 1) AS position,
        unnest(doc -> '$.meetings[*]') AS meeting
    FROM documents
)
