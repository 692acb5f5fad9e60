SELECT book, capture_date,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_array_length(document, '$.payload.bids'), 0) = 0
                 OR coalesce(json_array_length(document, '$.payload.asks'), 0) = 0 THEN 'empty_side'
            WHEN (isfinite(bid) AND isfinite(ask) AND ask <> 0) IS NOT TRUE THEN 'bad_price'
            WHEN bid > ask THEN 'crossed'
            ELSE 'ok'
       END AS outcome,
       count(*) AS n_responses
FROM responses
GROUP BY ALL
