SELECT conv_id, turn,
       coalesce(regexp_matches(lower(text), 'order|customer|product|sales|revenue|date|city|delivery|rating|review|dataset|data|chart|graph|top|bottom|average|mean|max|min|count|sum'), false) AS is_relevant
FROM (SELECT DISTINCT * FROM chat_messages)
WHERE role = 'user'
