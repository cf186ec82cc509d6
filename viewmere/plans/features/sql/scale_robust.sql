-- uses: raw_watches
SELECT session_id,
       (COLUMNS(* EXCLUDE session_id) - quantile_cont(COLUMNS(* EXCLUDE session_id), 0.5) OVER ())
       / coalesce(nullif(quantile_cont(COLUMNS(* EXCLUDE session_id), 0.75) OVER ()
                         - quantile_cont(COLUMNS(* EXCLUDE session_id), 0.25) OVER (), 0), 1) AS "\0"
FROM (SELECT session_id, watch_duration_minutes, progress_percentage, user_rating FROM raw_watches)
