SELECT seq, side, level_no, captured_at, book, price_text,
       if(isfinite(try_cast(price_text AS DOUBLE)), try_cast(price_text AS DOUBLE), NULL) AS price,
       if(isfinite(try_cast(amount_text AS DOUBLE)), try_cast(amount_text AS DOUBLE), NULL) AS amount
FROM (SELECT seq, side, captured_at, book, (generate_subscripts(listed, 1) - 1)::INT AS level_no,
             unnest(listed) ->> '$.price' AS price_text, unnest(listed) ->> '$.amount' AS amount_text
      FROM (SELECT *, 'bid' AS side, json_extract(document, '$.payload.bids[*]') AS listed FROM responses
            UNION ALL
            SELECT *, 'ask', json_extract(document, '$.payload.asks[*]') FROM responses)
      WHERE status = 200)
