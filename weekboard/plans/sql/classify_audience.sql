-- uses: listings
SELECT
    sheet_id,
    row_idx,
    gender,
    CASE
        WHEN regexp_matches(title, '(^|\PL)(?i:women|woman|female)(\PL|$)') THEN 'WOMEN_ONLY'
        WHEN regexp_matches(title, '(^|\PL)(?i:men|man|male)(\PL|$)') THEN 'MEN_ONLY'
        ELSE 'ALL'
    END AS gender_whole_words,
    open_meeting
FROM listings
