-- The history and the current event files together.
SELECT *, false AS uploaded FROM user_events UNION ALL SELECT *, true FROM {{uploaded_events}}
