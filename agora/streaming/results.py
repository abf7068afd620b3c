"""What the streaming jobs hold once every row has arrived, as DuckDB SQL
over the whole tables: the statements their tests compare them with."""

STREAM_LIKE_COUNTS_SQL = """
SELECT question_id, COUNT(*) AS num_likes FROM (SELECT DISTINCT * FROM question_likes) GROUP BY question_id
"""

STREAM_FOLLOW_COUNTS_SQL = """
SELECT question_id, COUNT(*) AS num_follows FROM (SELECT DISTINCT * FROM question_follows) GROUP BY question_id
"""

STREAM_MOST_LIKED_SQL = """
WITH c AS (SELECT question_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM question_likes)
           WHERE question_id IN (SELECT id FROM questions) GROUP BY question_id),
     r AS (SELECT ROW_NUMBER() OVER (ORDER BY n DESC, question_id) AS rank, question_id, n AS num_likes FROM c)
SELECT * FROM r WHERE rank <= 10
"""

STREAM_VALIDATE_LIKES_SQL = """
SELECT DISTINCT id, user_id, question_id FROM question_likes
WHERE user_id IN (SELECT id FROM users) AND question_id IN (SELECT id FROM questions)
"""

STREAM_DAILY_LIKES_SQL = """
SELECT l.question_id, CAST(t.created_at AS DATE) AS day, COUNT(*) AS num_likes
FROM (SELECT DISTINCT * FROM question_likes) l JOIN (SELECT DISTINCT * FROM like_times) t ON t.id = l.id
WHERE t.received_at <= CAST(t.created_at AS DATE) + INTERVAL 3 DAY
GROUP BY ALL
"""
