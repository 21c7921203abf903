-- Every page view as the compact click message {"link","time","id"}.
SELECT event_key, view_time_ms AS time, view_id AS id,
       json_object('link', link, 'time', view_time_ms, 'id', view_id)::VARCHAR AS payload
FROM page_views
