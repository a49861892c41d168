-- Articles that the archive and a rebuild from the feed don't hold alike.
WITH stored AS (SELECT gkg_record_id FROM stored_articles WHERE false),
periods AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(TIMESTAMP '2015-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)),
{period_load},
rebuilt AS ({archive_rows}),
compared AS (
    SELECT gkg_record_id, CASE WHEN b.loaded_at IS NULL THEN 'lost' WHEN a.loaded_at IS NULL THEN 'added' ELSE 'changed' END AS status,
           list_filter([
               CASE WHEN a.published_at IS DISTINCT FROM b.published_at THEN 'published_at' END,
               CASE WHEN a.media_type IS DISTINCT FROM b.media_type THEN 'media_type' END,
               CASE WHEN a.media_outlet IS DISTINCT FROM b.media_outlet THEN 'media_outlet' END,
               CASE WHEN a.url IS DISTINCT FROM b.url THEN 'url' END,
               CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
               CASE WHEN a.tone_avg IS DISTINCT FROM b.tone_avg THEN 'tone_avg' END,
               CASE WHEN a.tone_raw IS DISTINCT FROM b.tone_raw THEN 'tone_raw' END,
               CASE WHEN list_sort(list_distinct(a.theme_codes)) IS DISTINCT FROM list_sort(list_distinct(b.theme_codes))
                    THEN 'theme_codes' END,
               CASE WHEN list_sort(list_distinct(a.organization_names)) IS DISTINCT FROM list_sort(list_distinct(b.organization_names))
                    THEN 'organization_names' END,
               CASE WHEN list_sort(list_distinct(a.person_names)) IS DISTINCT FROM list_sort(list_distinct(b.person_names))
                    THEN 'person_names' END,
               CASE WHEN a.location_mentions IS DISTINCT FROM b.location_mentions THEN 'location_mentions' END,
               CASE WHEN a.mentioned_amounts IS DISTINCT FROM b.mentioned_amounts THEN 'mentioned_amounts' END,
               CASE WHEN a.mentioned_quotes IS DISTINCT FROM b.mentioned_quotes THEN 'mentioned_quotes' END,
               CASE WHEN a.additional_names IS DISTINCT FROM b.additional_names THEN 'additional_names' END
           ], lambda c: c IS NOT NULL) AS differing
    FROM stored_articles a FULL JOIN rebuilt b USING (gkg_record_id))
SELECT gkg_record_id, status, CASE WHEN status = 'changed' THEN differing ELSE [] END AS changed_columns
FROM compared WHERE status <> 'changed' OR len(differing) > 0
