-- Each document's text with null as empty, and with A-Z lower-cased. Statements built on it take ids to be unique.
SELECT doc_id, coalesce(text, '') AS content,
       translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM documents
