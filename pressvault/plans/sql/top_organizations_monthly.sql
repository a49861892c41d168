-- Top 10 organization names per month by articles, dense ranks.
SELECT * FROM (
    SELECT month, organization_name, n_articles,
           dense_rank() OVER (PARTITION BY month ORDER BY n_articles DESC)::INTEGER AS rank
    FROM (SELECT month, v AS organization_name, count(*) AS n_articles
          FROM (SELECT DISTINCT gkg_record_id, date_trunc('month', published_at)::DATE AS month,
                       unnest(organization_names) AS v
                FROM stored_articles WHERE published_at IS NOT NULL)
          GROUP BY 1, 2))
WHERE rank <= 10
