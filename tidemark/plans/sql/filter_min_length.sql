-- Raw comments with a body of at least 16 code points, untrimmed.
SELECT comment_id, body FROM forum_comments WHERE body IS NOT NULL AND length(body) >= 16
