-- Each undeleted line's latest image.
-- uses: details_by_load
SELECT * EXCLUDE (load_time, is_deleted) FROM details_by_load WHERE load_time = 'infinity'
