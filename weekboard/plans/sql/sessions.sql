-- The sessions of every programme that is complete JSON with objects, lists and text where expected.
WITH documents AS (
    SELECT *, try_cast(body AS JSON) AS doc
    FROM programmes
    WHERE json_type(doc) = 'OBJECT' AND NOT EXISTS (
        SELECT * FROM json_tree(try_cast(body AS JSON))
        WHERE type <> 'NULL' AND type <> CASE
            WHEN regexp_full_match(fullkey, '\$\.channels(\[\d+\]\.sessions)?') THEN 'ARRAY'
            WHEN regexp_full_match(fullkey, '\$\.(eventTimestamps|donateDetails'
                '|channels\[\d+\](\.connectionDetails|\.sessions\[\d+\])?)') THEN 'OBJECT'
            WHEN regexp_full_match(fullkey, '\$\.(title|eventTimestamps\.(start|end)'
                '|donateDetails\.(title|url)|channels\[\d+\]\.(channelTitle|scheduleModalTitle'
                '|channelSubject|youTubeUrl|notes|connectionDetails\.(joinUrl|zoomId|zoomPassword)'
                '|sessions\[\d+\]\.(startTimestamp|title|speaker|sessionType|language|notes)))')
                THEN 'VARCHAR'
        END
    )
),
channels AS (
    SELECT
        * EXCLUDE (body, doc),
        doc -> 'eventTimestamps' AS event,
        (generate_subscripts(doc -> '$.channels[*]', 1) - 1)::INTEGER AS channel_idx,
        unnest(doc -> '$.channels[*]') AS channel
    FROM documents
)
SELECT
    * EXCLUDE (event, channel, session),
    channel ->> 'channelTitle' AS channel_title,
    channel ->> '$.connectionDetails.zoomId' AS meeting_id,
    channel ->> '$.connectionDetails.zoomPassword' AS password,
    channel ->> '$.connectionDetails.joinUrl' AS join_url,
    session ->> 'startTimestamp' AS start_text,
    session ->> 'title' AS title,
    session ->> 'speaker' AS speaker,
    session ->> 'sessionType' AS session_type,
    session ->> 'language' AS language,
    list_transform(
        [start_text, event ->> 'start', event ->> 'end'],
        lambda t: try_cast(regexp_extract(t, '^[\d-]{10}T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
    ) AS instants,
    instants[1] AS starts_at,
    instants[2] AS event_start,
    instants[3] AS event_end
FROM (
    SELECT
        *,
        (generate_subscripts(channel -> '$.sessions[*]', 1) - 1)::INTEGER AS session_idx,
        unnest(channel -> '$.sessions[*]') AS session
    FROM channels
)
