WITH m AS (SELECT DISTINCT * FROM chat_messages),
last AS (SELECT conv_id, max(turn) AS last_turn FROM m GROUP BY conv_id)
SELECT m.conv_id, max(m.turn) AS turn, arg_max(m.text, m.turn) AS text
FROM m JOIN last ON m.conv_id = last.conv_id
WHERE m.role = 'user' AND m.text IS NOT NULL AND m.turn < last.last_turn
GROUP BY m.conv_id
