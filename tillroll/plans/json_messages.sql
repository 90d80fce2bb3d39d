-- Every message, with its text if that is one well-formed JSON object.
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
