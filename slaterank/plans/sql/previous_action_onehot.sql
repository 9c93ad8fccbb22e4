, prev AS (
    SELECT session_id, step, lag(action_type) OVER (PARTITION BY session_id ORDER BY step) AS pa FROM log
)
SELECT t.session_id, t.step,
  CAST(coalesce(pa = 'clickout item', false) AS INTEGER) AS lat_co,
  CAST(coalesce(pa = 'interaction item rating', false) AS INTEGER) AS lat_iir,
  CAST(coalesce(pa = 'interaction item info', false) AS INTEGER) AS lat_iif,
  CAST(coalesce(pa = 'interaction item image', false) AS INTEGER) AS lat_iii,
  CAST(coalesce(pa = 'interaction item deals', false) AS INTEGER) AS lat_iid,
  CAST(coalesce(pa = 'search for item', false) AS INTEGER) AS lat_sfi,
  CAST(coalesce(pa = 'search for destination', false) AS INTEGER) AS lat_sfd,
  CAST(coalesce(pa = 'search for poi', false) AS INTEGER) AS lat_sfp,
  CAST(coalesce(pa = 'change of sort order', false) AS INTEGER) AS lat_coso,
  CAST(coalesce(pa = 'filter selection', false) AS INTEGER) AS lat_fis
FROM targets t JOIN prev USING (session_id, step)
