-- Records whose gildings field starts with an opening brace.
SELECT record_id, gildings FROM scored_comments WHERE starts_with(gildings, '{')
