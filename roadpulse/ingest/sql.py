"""What the validation jobs return, stated in DuckDB SQL. The tests compare the two.

The `..._CTE` constants are named subqueries that other packages' SQL builds on.
"""

LISTED_CTE = r"""
listed AS (
    SELECT line_no, regexp_replace(line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS link_id
    FROM link_list_lines
    WHERE link_id <> '')"""

# DuckDB has no XML parser. A payload is split into tags and text, and is well-formed if the tags nest into one root.
# Namespaces, DTDs and numeric character entities are not covered.
POLLS_CTE = r"""
distinct_polls AS (SELECT DISTINCT * FROM poll_responses),
tokens AS (
    SELECT poll_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (SELECT poll_id,
                 regexp_extract_all(regexp_replace(payload, '^<\?xml [^>]*\?>', ''),
                                    '(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<[^<>]*>|[^<]+|<') AS parts
          FROM distinct_polls)),
typed_tokens AS (
    SELECT *, regexp_extract(token, '^</?([\w.-]+)', 1) AS tag,
           CASE WHEN regexp_full_match(token, '<[A-Za-z_][\w.-]*(\s+\w+="[^"]*")*\s*>') THEN 'open'
                WHEN regexp_full_match(token, '<[A-Za-z_][\w.-]*(\s+\w+="[^"]*")*\s*/>') THEN 'empty'
                WHEN regexp_full_match(token, '</[\w.-]+\s*>') THEN 'close'
                WHEN token LIKE '<!--%-->' THEN 'comment'
                WHEN token LIKE '<![CDATA[%]]>' THEN 'cdata'
                WHEN regexp_full_match(token, '([^<&]|&(amp|lt|gt|quot|apos);)*') THEN 'text'
                ELSE 'bad' END AS kind
    FROM tokens),
nested_tokens AS (
    SELECT *,
           sum(CASE kind WHEN 'open' THEN 1 WHEN 'close' THEN -1 ELSE 0 END) OVER so_far
               + (kind IN ('close', 'empty'))::INT AS depth,
           max(CASE WHEN kind IN ('open', 'close', 'empty') THEN place END) OVER so_far AS after_tag
    FROM typed_tokens
    WINDOW so_far AS (PARTITION BY poll_id ORDER BY place)),
texts AS (
    SELECT poll_id, after_tag AS place,
           string_agg(CASE kind WHEN 'cdata' THEN token[10:-4] ELSE
               token.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&apos;', '''')
                    .replace('&amp;', '&') END, '' ORDER BY nested_tokens.place) AS text
    FROM nested_tokens WHERE kind IN ('text', 'cdata') GROUP BY poll_id, after_tag),
elements AS (
    SELECT poll_id, place, tag, depth, CASE kind WHEN 'open' THEN coalesce(text, '') ELSE '' END AS text,
           CASE kind WHEN 'open' THEN lead(place) OVER same_depth ELSE place END AS end_place,
           kind = 'empty' OR lead(tag) OVER same_depth IS NOT DISTINCT FROM tag AS is_closed
    FROM nested_tokens LEFT JOIN texts USING (poll_id, place)
    WHERE kind IN ('open', 'close', 'empty')
    WINDOW same_depth AS (PARTITION BY poll_id, depth ORDER BY place)
    QUALIFY kind <> 'close'),
stray AS (
    SELECT poll_id FROM nested_tokens
    WHERE kind = 'bad' OR (depth <= 0 AND kind <> 'comment' AND NOT regexp_full_match(token, '\s*'))),
documents AS (
    SELECT poll_id, min(place) FILTER (tag = 'row' AND depth = 2) AS row_start,
           min(end_place) FILTER (tag = 'row' AND depth = 2) AS row_end,
           arg_min(text, place) FILTER (tag = 'MESSAGE' AND depth > 1) AS message
    FROM elements ANTI JOIN stray USING (poll_id)
    GROUP BY poll_id
    HAVING bool_and(is_closed) AND count(*) FILTER (depth = 1) = 1),
first_rows AS (
    SELECT poll_id, trim(arg_min(text, place) FILTER (tag = 'prcs_spd'), e' \t\r\n') AS speed_text,
           trim(arg_min(text, place) FILTER (tag = 'prcs_trv_time'), e' \t\r\n') AS time_text
    FROM documents JOIN elements USING (poll_id)
    WHERE depth = 3 AND place BETWEEN row_start AND row_end
    GROUP BY poll_id),
polls AS (
    SELECT p.poll_id, cycle_id, link_id, fetched_at,
           CASE WHEN speed_text IS NULL THEN 0
                WHEN regexp_full_match(speed_text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
                THEN speed_text::DOUBLE END AS avg_speed,
           CASE WHEN time_text IS NULL THEN 0
                WHEN regexp_full_match(time_text, '[+-]?\d+') THEN TRY_CAST(time_text AS BIGINT) END AS travel_time,
           CASE WHEN http_status IS NULL OR http_status >= 400 OR payload IS NULL THEN 'network_error'
                WHEN d.poll_id IS NULL THEN 'malformed'
                WHEN row_start IS NULL THEN 'api_error'
                WHEN avg_speed IS NULL OR travel_time IS NULL THEN 'bad_number'
                WHEN travel_time <= 0 THEN 'invalid_travel_time' END AS reason,
           CASE WHEN reason = 'api_error' THEN coalesce(message, '알 수 없는 API 오류') END AS api_message
    FROM distinct_polls p
    LEFT JOIN documents d ON d.poll_id = p.poll_id
    LEFT JOIN first_rows r ON r.poll_id = p.poll_id)"""

OBJECTS_CTE = """
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
    FROM (SELECT *, try(decode(value)) AS body FROM topic_messages))"""

MESSAGES_CTE = f"""{OBJECTS_CTE},
members AS (
    SELECT msg_partition, msg_offset, unnest(json_keys(object)) AS name, unnest(json_extract(object, '$.*')) AS content,
           generate_subscripts(json_keys(object), 1) AS place
    FROM objects WHERE topic = 'realtime-traffic'),
last_members AS (
    SELECT msg_partition, msg_offset,
           arg_max(content, place) FILTER (name = 'link_id') AS id_json,
           arg_max(content, place) FILTER (name = 'avg_speed')::VARCHAR AS speed_json,
           arg_max(content, place) FILTER (name = 'travel_time')::VARCHAR AS time_json,
           arg_max(content, place) FILTER (name = 'timestamp')::VARCHAR AS stamp_json
    FROM members GROUP BY ALL),
messages AS (
    SELECT msg_partition, msg_offset, appended_at, json_extract_string(id_json, '$') AS link_id,
           TRY_CAST(speed_json || '' AS DOUBLE) AS avg_speed,
           CASE WHEN regexp_full_match(time_json, '-?[0-9]+') THEN TRY_CAST(time_json || '' AS INT) END AS travel_time,
           TRY_CAST(stamp_json || '' AS DOUBLE) AS "timestamp",
           CASE WHEN link_id IS NULL OR "timestamp" IS NULL OR NOT isfinite("timestamp") THEN 'null_key'
                WHEN length(link_id) > 50 THEN 'too_long' END AS key_fault
    FROM topic_messages LEFT JOIN last_members USING (msg_partition, msg_offset)
    WHERE topic = 'realtime-traffic'),
numbered_messages AS (
    SELECT *, row_number() OVER (PARTITION BY link_id, "timestamp"
                                 ORDER BY appended_at, msg_partition, msg_offset) AS copy_no
    FROM messages),
first_messages AS (SELECT * FROM numbered_messages WHERE key_fault IS NULL AND copy_no = 1)"""

SCREENED_CTE = f"""{MESSAGES_CTE},
screened AS (
    SELECT m.*, coalesce(key_fault, CASE WHEN t.link_id IS NOT NULL THEN 'already_stored'
                                         WHEN copy_no > 1 THEN 'duplicate_key' END) AS reason
    FROM numbered_messages m LEFT JOIN traffic_data t ON t.link_id = m.link_id AND t.timestamp = m.timestamp)"""

LINK_LIST_LOAD = f"""
WITH {LISTED_CTE}
SELECT line_no, link_id, row_number() OVER (ORDER BY line_no) AS poll_order FROM listed"""

POLL_READINGS = f"""
WITH {POLLS_CTE}
SELECT poll_id, link_id, avg_speed, travel_time, fetched_at AS "timestamp" FROM polls WHERE reason IS NULL"""

POLL_REJECTS = f"""
WITH {POLLS_CTE}
SELECT poll_id, link_id, reason, api_message FROM polls WHERE reason IS NOT NULL"""

CYCLE_YIELD = f"""
WITH {POLLS_CTE}
SELECT cycle_id, count(*) AS total_links, count(*) FILTER (reason IS NULL) AS success_count,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM polls GROUP BY cycle_id"""

MESSAGE_DECODE = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, link_id, avg_speed, travel_time, "timestamp" FROM messages"""

MESSAGE_REJECTS = f"""
WITH {SCREENED_CTE}
SELECT msg_partition, msg_offset, link_id, "timestamp", reason FROM screened WHERE reason IS NOT NULL"""

INGEST_ATOMIC_BATCHES = f"""
WITH {SCREENED_CTE}
SELECT msg_partition, floor(epoch(appended_at) / 60)::BIGINT * 60 AS minute_start, count(*) AS n_messages,
       count(reason) AS n_bad, CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS n_written
FROM screened GROUP BY msg_partition, minute_start"""

CAMERA_LOAD_REJECTS = """
WITH checked AS (
    SELECT *, CASE WHEN id IS NULL OR name IS NULL OR stream_url IS NULL THEN 'null_field'
                   WHEN length(id) > 50 OR length(name) > 100 THEN 'too_long'
                   WHEN id IN (SELECT id FROM cctv_streams) THEN 'already_stored' END AS fault
    FROM cctv_load_rows)
SELECT row_no, id, coalesce(fault, 'duplicate_id') AS reason
FROM checked
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY id, fault ORDER BY row_no) > 1"""
