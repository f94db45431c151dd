SELECT
    site_id,
    CASE
        WHEN sites.site_id IS NULL THEN 'orphan'
        WHEN oldest_write IS NULL THEN 'unpublished'
        WHEN document IS NULL THEN 'page_only'
        WHEN page IS NULL THEN 'json_only'
        WHEN NOT contains(page, 'const JSON_SCHEDULE=') THEN 'not_injected'
        WHEN NOT ends_with(document, ']}') OR NOT (
            contains(page, 'const JSON_SCHEDULE=' || document)
            OR contains(page, 'const JSON_SCHEDULE=' || replace(document, '<', '\u003c'))
        ) THEN 'mismatch'
        WHEN oldest_write < (SELECT max(modified_at) FROM site_files) - INTERVAL 12 HOURS THEN 'outdated'
        ELSE 'ok'
    END AS state,
    oldest_write,
    coalesce(total_bytes, 0) AS total_bytes
FROM sites
FULL JOIN (
    SELECT
        left(file_name, -5) AS site_id,
        max(body) FILTER (ends_with(file_name, '.html')) AS page,
        max(body) FILTER (ends_with(file_name, '.json')) AS document,
        min(modified_at) AS oldest_write,
        sum(strlen(body))::BIGINT AS total_bytes
    FROM site_files
    WHERE right(file_name, 5) IN ('.html', '.json')
    GROUP BY 1
) USING (site_id)
