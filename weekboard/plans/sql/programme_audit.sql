-- uses: sessions
SELECT programme_id, channel_idx, session_idx, problem, starts_at
FROM sessions s, unnest(['bad_start', 'outside_event', 'overlap', 'no_link', 'incomplete']) p(problem)
WHERE CASE problem
    WHEN 'bad_start' THEN starts_at IS NULL
    WHEN 'outside_event' THEN starts_at < event_start OR starts_at >= event_end
    WHEN 'no_link' THEN coalesce(join_url, '') = ''
    WHEN 'incomplete' THEN coalesce(title, '') = '' OR coalesce(speaker, '') = ''
    ELSE EXISTS (
        SELECT * FROM sessions o
        WHERE o.programme_id = s.programme_id AND o.channel_idx = s.channel_idx
            AND o.session_idx <> s.session_idx
            AND abs(epoch_us(o.starts_at) - epoch_us(s.starts_at)) < 3600000000
    )
END
