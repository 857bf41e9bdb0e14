-- Raw comments whose body, gildings and subreddit are all present.
SELECT comment_id, body, gildings, subreddit
FROM forum_comments
WHERE body IS NOT NULL AND gildings IS NOT NULL AND subreddit IS NOT NULL
