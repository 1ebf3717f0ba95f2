-- Each weather answer with its body, if that is one JSON object, and the elements of its daily.time array.
SELECT *,
    CASE WHEN json_type(body, '$.daily.time') = 'ARRAY' THEN json_extract_string(body, '$.daily.time[*]') END AS times
FROM (
    SELECT reponse_id, site_id, statut_http, recu_le,
        CASE WHEN statut_http = 200 AND json_valid(corps) AND regexp_matches(corps, '^\s*\{') THEN corps END AS body
    FROM meteo_reponses
)
