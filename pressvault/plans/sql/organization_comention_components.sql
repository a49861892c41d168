-- Organization names linked by at least 3 shared articles, grouped into connected
-- components named by their smallest name, with the component's size.
WITH RECURSIVE links AS (
    SELECT DISTINCT gkg_record_id, unnest(organization_names) AS v FROM stored_articles),
edges AS (
    SELECT a.v AS src, b.v AS dst
    FROM links a JOIN links b ON a.gkg_record_id = b.gkg_record_id AND a.v < b.v
    GROUP BY a.v, b.v HAVING count(*) >= 3),
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(node, label) AS (
    SELECT DISTINCT src, src FROM both_ways
    UNION
    SELECT w.dst, r.label FROM reach r JOIN both_ways w ON r.node = w.src),
comp AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT node AS organization_name, component,
       count(*) OVER (PARTITION BY component) AS component_size
FROM comp
