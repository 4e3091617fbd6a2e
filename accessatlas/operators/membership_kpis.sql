-- Per day: membership pairs used for expansion, expanded, broad, largest, failed and cyclic groups.
WITH RECURSIVE groups AS (
WITH RECURSIVE gm AS (
  SELECT snapshot_date, lower(groupId) AS group_id, unnest(members) AS m
  FROM member_pages WHERE error IS NULL AND members IS NOT NULL
), edges AS (
  SELECT DISTINCT snapshot_date, group_id, lower(coalesce(m.id, '')) AS member_id
  FROM gm WHERE m IS NOT NULL AND lower(coalesce(m.id, '')) <> ''
), closure(snapshot_date, group_id, member_id) AS (
  SELECT snapshot_date, group_id, member_id FROM edges
  UNION
  SELECT c.snapshot_date, c.group_id, e.member_id FROM closure c
  JOIN edges e ON e.snapshot_date = c.snapshot_date AND e.group_id = c.member_id
), counts AS (
  SELECT snapshot_date, group_id, count(*) AS n FROM closure WHERE member_id <> group_id GROUP BY ALL
), listed AS (
  SELECT snapshot_date, lower(groupId) AS group_id, min(nullif(error, '')) AS error FROM member_pages GROUP BY ALL
)
SELECT l.snapshot_date, l.group_id, coalesce(c.n, 0)::INT AS member_count, coalesce(c.n, 0) > 5000 AS is_broad,
       substr(l.error, 1, 400) AS error
FROM listed l LEFT JOIN counts c USING (snapshot_date, group_id)
), gm AS (
  SELECT snapshot_date, lower(groupId) AS group_id, unnest(members) AS m
  FROM member_pages WHERE error IS NULL AND members IS NOT NULL
), edges AS (
  SELECT DISTINCT snapshot_date, group_id, lower(coalesce(m.id, '')) AS member_id
  FROM gm WHERE m IS NOT NULL AND lower(coalesce(m.id, '')) <> ''
), closure(snapshot_date, group_id, member_id) AS (
  SELECT snapshot_date, group_id, member_id FROM edges
  UNION
  SELECT c.snapshot_date, c.group_id, e.member_id FROM closure c
  JOIN edges e ON e.snapshot_date = c.snapshot_date AND e.group_id = c.member_id
), bridge AS (
  SELECT c.snapshot_date, c.group_id, c.member_id FROM closure c
  JOIN groups g ON g.snapshot_date = c.snapshot_date AND g.group_id = c.group_id
  WHERE c.member_id <> c.group_id AND NOT g.is_broad
), b AS (
  SELECT snapshot_date, count(*) AS group_memberships, count(DISTINCT group_id) AS expanded_groups
  FROM bridge GROUP BY ALL
), cyc AS (
  SELECT snapshot_date, count(DISTINCT group_id) AS cyclic_groups FROM closure WHERE member_id = group_id GROUP BY ALL
), g AS (
  SELECT snapshot_date, count(*) FILTER (WHERE is_broad) AS broad_groups, max(member_count)::INT AS largest_group,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed_groups
  FROM groups GROUP BY ALL
)
SELECT g.snapshot_date, coalesce(group_memberships, 0) AS group_memberships, coalesce(expanded_groups, 0) AS expanded_groups,
       broad_groups, largest_group, failed_groups, coalesce(cyclic_groups, 0) AS cyclic_groups
FROM g LEFT JOIN b USING (snapshot_date) LEFT JOIN cyc USING (snapshot_date)
