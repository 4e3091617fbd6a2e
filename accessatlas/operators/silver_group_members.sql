-- Direct membership edges per day from paged listings; a member listed
-- more than once keeps its smallest (name, upn, type).
WITH m AS (
  SELECT snapshot_date, lower(groupId) AS group_id, unnest(members) AS m
  FROM (SELECT DISTINCT * FROM member_pages) WHERE error IS NULL AND members IS NOT NULL
), r AS (
  SELECT snapshot_date, group_id, lower(coalesce(m.id, '')) AS member_id, m.displayName AS member_name,
         m.userPrincipalName AS member_upn, m.type AS member_type
  FROM m WHERE m IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, group_id, member_id
                               ORDER BY member_name NULLS LAST, member_upn NULLS LAST,
                                        member_type NULLS LAST) AS rn
  FROM r
)
SELECT snapshot_date, group_id, member_id, member_name, member_upn, member_type FROM ranked WHERE rn = 1
