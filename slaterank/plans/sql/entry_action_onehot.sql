, sub AS (
    SELECT session_id, city, min(step) AS start FROM hist GROUP BY session_id, city
),
latest AS (SELECT session_id, max(start) AS start FROM sub GROUP BY session_id),
entry AS (
    SELECT l.session_id, h.action_type AS a
    FROM latest l JOIN hist h ON h.session_id = l.session_id AND h.step = l.start
)
SELECT t.session_id, t.step,
  CAST(coalesce(a = 'search for destination', false) AS INTEGER) AS at_fa_sfd,
  CAST(coalesce(a = 'interaction item image', false) AS INTEGER) AS at_fa_iii,
  CAST(coalesce(a = 'clickout item', false) AS INTEGER) AS at_fa_coi,
  CAST(coalesce(a = 'search for item', false) AS INTEGER) AS at_fa_sfi,
  CAST(coalesce(a = 'search for poi', false) AS INTEGER) AS at_fa_sfp,
  CAST(coalesce(a = 'change of sort order', false) AS INTEGER) AS at_fa_coso,
  CAST(coalesce(a = 'filter selection', false) AS INTEGER) AS at_fa_fis,
  CAST(coalesce(a = 'interaction item info', false) AS INTEGER) AS at_fa_iiinfo,
  CAST(coalesce(a = 'interaction item rating', false) AS INTEGER) AS at_fa_iirat,
  CAST(coalesce(a = 'interaction item deals', false) AS INTEGER) AS at_fa_iidea
FROM targets t LEFT JOIN entry e USING (session_id)
