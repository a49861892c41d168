-- Articles linked to one of another outlet, at most 2 days apart, that shares 2 names or
-- more and half of all names of the two; stories are what links connect.
WITH RECURSIVE
names AS (
    SELECT gkg_record_id, media_outlet, published_at::DATE AS day, list_distinct(list({name_key})) AS keys
    FROM (SELECT *, unnest(list_concat(organization_names, person_names)) AS value FROM stored_articles)
    WHERE published_at IS NOT NULL AND media_outlet IS NOT NULL AND {name_key} <> ''
    GROUP BY ALL),
links AS (
    SELECT a.gkg_record_id AS src, b.gkg_record_id AS dst
    FROM names a JOIN names b ON a.media_outlet <> b.media_outlet AND abs(a.day - b.day) <= 2
    WHERE len(list_intersect(a.keys, b.keys)) >= 2
      AND len(list_intersect(a.keys, b.keys)) >= 0.5 * len(list_distinct(list_concat(a.keys, b.keys)))),
reach(node, label) AS (
    SELECT DISTINCT src, src FROM links
    UNION
    SELECT l.dst, r.label FROM reach r JOIN links l ON r.node = l.src),
stories AS (SELECT node, min(label) AS story_id FROM reach GROUP BY node)
SELECT node AS gkg_record_id, story_id, count(*) OVER (PARTITION BY story_id) AS n_articles, n_outlets
FROM stories JOIN (
    SELECT story_id, count(DISTINCT media_outlet) AS n_outlets
    FROM stories JOIN names ON node = gkg_record_id GROUP BY story_id) USING (story_id)
