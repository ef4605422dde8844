"""Reference SQL (DuckDB dialect) stating what the batch jobs return, over the tables as views.

These are independent, row-at-a-time statements of each job's result, used by the tests to check
the Spark jobs. They are not used to run anything in production.
"""

# Archive lines that decode as seven-field tweets (exact JSON types; hashtags a sorted set).
ARCHIVE_TWEETS = r"""
archive_checked AS (
  SELECT line, batch_time,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN
           coalesce(json_type(line, '$.id') = 'VARCHAR' AND json_type(line, '$.text') = 'VARCHAR'
             AND json_type(line, '$.countryCode') = 'VARCHAR' AND json_type(line, '$.stateCode') = 'VARCHAR'
             AND json_type(line, '$.city') = 'VARCHAR' AND json_type(line, '$.retweet') = 'BOOLEAN'
             AND json_type(line, '$.hashtags') = 'ARRAY'
             AND len(list_filter(json_type(line, '$.hashtags[*]'), lambda x: x <> 'VARCHAR')) = 0, false)
         ELSE false END AS ok,
         CASE WHEN json_valid(line) THEN 'wrong_shape' ELSE 'malformed' END AS reason
  FROM tweet_archive
),
archive_tweets AS (
  SELECT row_number() OVER () AS rid, batch_time, line,
         json_extract_string(line, '$.id') AS id,
         json_extract_string(line, '$.text') AS text,
         list_sort(list_distinct(json_extract_string(line, '$.hashtags[*]'))) AS hashtags,
         CAST(json_extract(line, '$.retweet') AS BOOLEAN) AS retweet,
         json_extract_string(line, '$.countryCode') AS countryCode,
         json_extract_string(line, '$.stateCode') AS stateCode,
         json_extract_string(line, '$.city') AS city
  FROM archive_checked WHERE ok
)"""

# Lookup-mode scores of every archive row.
ARCHIVE_SCORED = ARCHIVE_TWEETS + r""",
archive_hits AS (
  SELECT t.rid, l.word, l.score
  FROM (SELECT rid, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS w FROM archive_tweets) t
  JOIN sentiment_lexicon l ON l.word = t.w
),
archive_scored AS (
  SELECT a.*, CAST(coalesce(s.sentiment, 0) AS INTEGER) AS sentiment,
         CAST(coalesce(s.passion, 0) AS INTEGER) AS passion, coalesce(s.hits, 0) AS hits
  FROM archive_tweets a LEFT JOIN (
    SELECT rid, sum(score) AS sentiment, sum(abs(score)) AS passion, count(*) AS hits FROM archive_hits GROUP BY rid
  ) s USING (rid)
),
archive_by_join AS (
  SELECT a.*, p.total AS join_sentiment
  FROM archive_scored a JOIN (
    SELECT id, CAST(sum(sentiment) AS BIGINT) AS total FROM archive_scored GROUP BY id HAVING sum(hits) > 0
  ) p USING (id)
)"""

TWEET_COLS = "id, text, hashtags, retweet, countryCode, stateCode, city"

ARCHIVE_SCAN = f"WITH {ARCHIVE_TWEETS} SELECT {TWEET_COLS} FROM archive_tweets"

DECODE_REJECTS = f"WITH {ARCHIVE_TWEETS} SELECT batch_time, line, reason FROM archive_checked WHERE NOT ok"

TWEET_SENTIMENT = f"WITH {ARCHIVE_SCORED} SELECT {TWEET_COLS}, sentiment FROM archive_scored"

TWEET_PASSION = f"WITH {ARCHIVE_SCORED} SELECT {TWEET_COLS}, passion FROM archive_scored"

TWEET_EMOTION = f"WITH {ARCHIVE_SCORED} SELECT {TWEET_COLS}, sentiment, passion, 1 AS count FROM archive_scored"

WORD_SCORES = f"WITH {ARCHIVE_SCORED} SELECT a.id, h.word, h.score FROM archive_hits h JOIN archive_tweets a USING (rid)"

SENTIMENT_BY_ID = f"""WITH {ARCHIVE_SCORED}
SELECT a.id, CAST(sum(h.score) AS BIGINT) AS sentiment FROM archive_hits h JOIN archive_tweets a USING (rid) GROUP BY a.id"""

SENTIMENT_BY_JOIN = f"WITH {ARCHIVE_SCORED} SELECT {TWEET_COLS}, join_sentiment AS sentiment FROM archive_by_join"

STATE_EMOTION = f"""WITH {ARCHIVE_SCORED}
SELECT stateCode, count(*) AS tweets, CAST(sum(sentiment) AS BIGINT) AS sentiment, CAST(sum(passion) AS BIGINT) AS passion
FROM archive_scored GROUP BY stateCode"""

STATE_MEAN_SCORES = f"""WITH {ARCHIVE_SCORED}
SELECT stateCode, CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score,
       CAST(sum(passion) AS DOUBLE) / count(*) AS passion_score
FROM archive_scored GROUP BY stateCode"""

COUNTRY_EMOTION = f"""WITH {ARCHIVE_SCORED}
SELECT countryCode, count(*) AS tweets, CAST(sum(sentiment) AS BIGINT) AS sentiment, CAST(sum(passion) AS BIGINT) AS passion,
       CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score, CAST(sum(passion) AS DOUBLE) / count(*) AS passion_score
FROM archive_scored GROUP BY countryCode"""

CITY_EMOTION = f"""WITH {ARCHIVE_SCORED}
SELECT countryCode, stateCode, city, count(*) AS tweets, CAST(sum(sentiment) AS BIGINT) AS sentiment,
       CAST(sum(passion) AS BIGINT) AS passion, CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score
FROM archive_scored GROUP BY countryCode, stateCode, city"""

SENTIMENT_DISTRIBUTION = f"""WITH {ARCHIVE_SCORED}
SELECT sentiment, count(*) AS tweets, CAST(sum(passion) AS BIGINT) AS passion_total FROM archive_scored GROUP BY sentiment"""

HASHTAG_SENTIMENT = f"""WITH {ARCHIVE_SCORED}
SELECT hashtag, count(*) AS tweets, CAST(sum(sentiment) AS BIGINT) AS sentiment,
       CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score
FROM (SELECT unnest(hashtags) AS hashtag, sentiment FROM archive_scored) GROUP BY hashtag"""

MOST_PASSIONATE = f"""WITH {ARCHIVE_SCORED}
SELECT CAST(row_number() OVER (ORDER BY passion DESC, id, text) AS INTEGER) AS position, id, text, passion
FROM archive_scored ORDER BY passion DESC, id, text LIMIT 5"""

MOST_POSITIVE = f"""WITH {ARCHIVE_SCORED}
SELECT CAST(row_number() OVER (ORDER BY join_sentiment DESC, id, text) AS INTEGER) AS position, id, text,
       join_sentiment AS sentiment
FROM archive_by_join ORDER BY join_sentiment DESC, id, text LIMIT 5"""

MOST_NEGATIVE = f"""WITH {ARCHIVE_SCORED}
SELECT CAST(row_number() OVER (ORDER BY join_sentiment, id, text) AS INTEGER) AS position, id, text,
       join_sentiment AS sentiment
FROM archive_by_join ORDER BY join_sentiment, id, text LIMIT 5"""

MOST_POSITIVE_LOOKUP = f"""WITH {ARCHIVE_SCORED}
SELECT CAST(row_number() OVER (ORDER BY sentiment DESC, id, text) AS INTEGER) AS position, id, text, sentiment
FROM archive_scored ORDER BY sentiment DESC, id, text LIMIT 5"""

MOST_NEGATIVE_LOOKUP = f"""WITH {ARCHIVE_SCORED}
SELECT CAST(row_number() OVER (ORDER BY sentiment, id, text) AS INTEGER) AS position, id, text, sentiment
FROM archive_scored ORDER BY sentiment, id, text LIMIT 5"""

_STATE_MEANS = """state_means AS (
  SELECT stateCode, CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score,
         CAST(sum(passion) AS DOUBLE) / count(*) AS passion_score
  FROM archive_scored GROUP BY stateCode
)"""

STATES_BY_PASSION = f"""WITH {ARCHIVE_SCORED}, {_STATE_MEANS}
SELECT CAST(row_number() OVER (ORDER BY passion_score DESC, stateCode) AS INTEGER) AS position, stateCode, passion_score
FROM state_means ORDER BY passion_score DESC, stateCode LIMIT 55"""

STATES_BY_SENTIMENT = f"""WITH {ARCHIVE_SCORED}, {_STATE_MEANS}
SELECT CAST(row_number() OVER (ORDER BY sentiment_score DESC, stateCode) AS INTEGER) AS position, stateCode, sentiment_score
FROM state_means ORDER BY sentiment_score DESC, stateCode LIMIT 55"""

TWEET_WORDS = f"""WITH {ARCHIVE_TWEETS},
lowered AS (SELECT rid, id, lower(text) AS t FROM archive_tweets),
parts AS (
  SELECT rid, id,
         CASE WHEN t = '' THEN [''::VARCHAR]
              WHEN regexp_replace(t, '[^a-zA-Z0-9_]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(t, '[^a-zA-Z0-9_]+$', ''), '[^a-zA-Z0-9_]+') END AS toks
  FROM lowered
)
SELECT id, CAST(g.pos - 1 AS INTEGER) AS pos, toks[g.pos] AS word
FROM parts, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS pos) g"""

REPEATED_IDS = f"""WITH {ARCHIVE_TWEETS}
SELECT id, sum(n) AS n_rows, count(*) AS n_versions FROM (
  SELECT {TWEET_COLS}, count(*) AS n FROM archive_tweets GROUP BY ALL
) GROUP BY id HAVING sum(n) > 1"""

ARCHIVE_LATEST_TWEETS = f"""WITH {ARCHIVE_TWEETS}
SELECT {TWEET_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_time DESC, line DESC) AS rn FROM archive_tweets
) WHERE rn = 1"""

MODE_MISMATCH = f"""WITH {ARCHIVE_SCORED}
SELECT id, n_rows, min_lookup, max_lookup, join_sentiment FROM (
  SELECT id, count(*) AS n_rows, min(sentiment) AS min_lookup, max(sentiment) AS max_lookup,
         CASE WHEN sum(hits) > 0 THEN CAST(sum(sentiment) AS BIGINT) END AS join_sentiment
  FROM archive_scored GROUP BY id
) WHERE join_sentiment IS NULL OR join_sentiment <> min_lookup OR join_sentiment <> max_lookup"""

LEXICON_WORD_HITS = f"""WITH {ARCHIVE_SCORED}
SELECT l.word, l.score, coalesce(h.occ, 0) AS occurrences, coalesce(h.tw, 0) AS tweets,
       CAST(l.score * coalesce(h.occ, 0) AS BIGINT) AS contribution
FROM sentiment_lexicon l LEFT JOIN (
  SELECT word, count(*) AS occ, count(DISTINCT rid) AS tw FROM archive_hits GROUP BY word
) h USING (word)"""

LEXICON_COVERAGE = f"""WITH {ARCHIVE_SCORED}
SELECT (SELECT count(*) FROM archive_tweets) AS tweet_rows,
       (SELECT CAST(coalesce(sum(len(regexp_extract_all(lower(text), '[a-z0-9_]+'))), 0) AS BIGINT) FROM archive_tweets) AS tokens,
       (SELECT count(*) FROM archive_hits) AS matched_tokens,
       (SELECT count(DISTINCT rid) FROM archive_hits) AS tweets_with_match,
       (SELECT count(DISTINCT word) FROM archive_hits) AS words_used,
       (SELECT count(*) FROM sentiment_lexicon) AS lexicon_entries"""

WORDS_BY_SCORE = """SELECT score, count(*) AS n, list_sort(list(word)) AS words FROM sentiment_lexicon GROUP BY score"""

HARSHEST_AND_NICEST = """SELECT min(score) AS harshest_score,
       (SELECT list_sort(list(word)) FROM sentiment_lexicon WHERE score = (SELECT min(score) FROM sentiment_lexicon)) AS harshest,
       max(score) AS nicest_score,
       (SELECT list_sort(list(word)) FROM sentiment_lexicon WHERE score = (SELECT max(score) FROM sentiment_lexicon)) AS nicest
FROM sentiment_lexicon HAVING count(*) > 0"""

UNMATCHABLE_LEXICON_ENTRIES = """SELECT word, score FROM sentiment_lexicon WHERE NOT regexp_full_match(word, '[a-z0-9_]+')"""

LEXICON_SCAN = "SELECT word, score FROM sentiment_lexicon"

# Structured statuses -> tweets.
STATUS_TWEETS = r"""
status_places AS (
  SELECT s.*, coalesce(place.place_type, '') AS pt, coalesce(place.name, '') AS nm,
         string_split_regex(regexp_replace(coalesce(place.full_name, ''), '(\s*,\s*)+$', ''), '\s*,\s*') AS parts
  FROM status_feed s WHERE place IS NOT NULL
),
status_tweets AS (
  SELECT CAST(id AS VARCHAR) AS id, text,
         coalesce(list_sort(list_distinct(list_transform(entities.hashtags, lambda h: h.text))), []::VARCHAR[]) AS hashtags,
         retweeted_status IS NOT NULL AS retweet,
         coalesce(place.country, '') AS countryCode,
         CASE WHEN len(parts) = 2 AND parts[1] = nm AND pt = 'city' THEN parts[2] ELSE '' END AS stateCode,
         CASE WHEN len(parts) = 2 AND parts[1] = nm AND pt = 'city' THEN parts[1] ELSE '' END AS city
  FROM status_places
)"""

STATUS_INGEST = f"WITH {STATUS_TWEETS} SELECT {TWEET_COLS} FROM status_tweets"

DROP_RETWEETS = f"WITH {STATUS_TWEETS} SELECT {TWEET_COLS} FROM status_tweets WHERE NOT retweet"

LOCATED_TWEETS = f"""WITH {STATUS_TWEETS}
SELECT {TWEET_COLS} FROM status_tweets WHERE countryCode <> '' AND stateCode <> '' AND city <> ''"""

PLACE_CITY_STATE = f"WITH {STATUS_TWEETS} SELECT CAST(id AS BIGINT) AS id, city, stateCode FROM status_tweets"

HASHTAG_SETS = """SELECT id, coalesce(list_sort(list_distinct(list_transform(entities.hashtags, lambda h: h.text))), []::VARCHAR[]) AS hashtags
FROM status_feed"""

_TERMS = r"""
terms AS (
  SELECT term, list_distinct(regexp_extract_all(lower(term), '[a-z0-9_]+')) AS toks FROM (SELECT DISTINCT term FROM track_terms)
),
status_toks AS (
  SELECT row_number() OVER () AS rid, *, regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+') AS wt FROM status_tweets
),
mentions AS (
  SELECT s.rid, t.term FROM status_toks s JOIN terms t ON len(t.toks) > 0 AND list_has_all(s.wt, t.toks)
)"""

TRACK_FILTER = f"""WITH {STATUS_TWEETS}, {_TERMS}
SELECT {TWEET_COLS} FROM status_toks
WHERE NOT EXISTS (SELECT 1 FROM terms WHERE len(toks) > 0) OR rid IN (SELECT rid FROM mentions)"""

TRACKED_TERM_SENTIMENT = f"""WITH {STATUS_TWEETS}, {_TERMS},
status_scores AS (
  SELECT s.rid, CAST(coalesce(sum(l.score), 0) AS BIGINT) AS sentiment
  FROM status_toks s LEFT JOIN (SELECT rid, unnest(wt) AS w FROM status_toks) t USING (rid)
  LEFT JOIN sentiment_lexicon l ON l.word = t.w GROUP BY s.rid
)
SELECT t.term, count(m.rid) AS tweets, CAST(coalesce(sum(sc.sentiment), 0) AS BIGINT) AS sentiment,
       CASE WHEN count(m.rid) > 0 THEN CAST(sum(sc.sentiment) AS DOUBLE) / count(m.rid) END AS sentiment_score
FROM terms t LEFT JOIN mentions m USING (term) LEFT JOIN status_scores sc USING (rid) GROUP BY t.term"""

# Input-topic values that decode as seven-field tweets.
TOPIC_TWEETS = r"""
topic_checked AS (
  SELECT value, timestamp, partition, "offset",
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN
           coalesce(json_type(value, '$.id') = 'VARCHAR' AND json_type(value, '$.text') = 'VARCHAR'
             AND json_type(value, '$.countryCode') = 'VARCHAR' AND json_type(value, '$.stateCode') = 'VARCHAR'
             AND json_type(value, '$.city') = 'VARCHAR' AND json_type(value, '$.retweet') = 'BOOLEAN'
             AND json_type(value, '$.hashtags') = 'ARRAY'
             AND len(list_filter(json_type(value, '$.hashtags[*]'), lambda x: x <> 'VARCHAR')) = 0, false)
         ELSE false END AS ok
  FROM topic_messages
),
topic_tweets AS (
  SELECT row_number() OVER () AS rid, timestamp, partition, "offset",
         json_extract_string(value, '$.id') AS id,
         json_extract_string(value, '$.text') AS text,
         list_sort(list_distinct(json_extract_string(value, '$.hashtags[*]'))) AS hashtags,
         CAST(json_extract(value, '$.retweet') AS BOOLEAN) AS retweet,
         json_extract_string(value, '$.countryCode') AS countryCode,
         json_extract_string(value, '$.stateCode') AS stateCode,
         json_extract_string(value, '$.city') AS city
  FROM topic_checked WHERE ok
)"""

DECODE_RECORDS = f"WITH {TOPIC_TWEETS} SELECT {TWEET_COLS} FROM topic_tweets"

TOPIC_SCAN = "SELECT key, value, topic, partition, \"offset\", timestamp FROM topic_messages"

INDEX_DOCS = """
index_docs AS (
  SELECT row_number() OVER () AS rid, id, text, list_sort(hashtags) AS hashtags, retweet, countryCode, stateCode, city
  FROM tweet_index
  WHERE id IS NOT NULL AND text IS NOT NULL AND hashtags IS NOT NULL AND retweet IS NOT NULL
    AND countryCode IS NOT NULL AND stateCode IS NOT NULL AND city IS NOT NULL
)"""

INDEX_QUERY_SCAN = f"""WITH {INDEX_DOCS}
SELECT {TWEET_COLS} FROM index_docs WHERE list_contains(regexp_extract_all(lower(text), '[a-z0-9_]+'), 'huh')"""

INDEX_STATE_SENTIMENT = f"""WITH {INDEX_DOCS},
scores AS (
  SELECT d.rid, d.stateCode, coalesce(sum(l.score), 0) AS sentiment
  FROM index_docs d LEFT JOIN (SELECT rid, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS w FROM index_docs) t USING (rid)
  LEFT JOIN sentiment_lexicon l ON l.word = t.w GROUP BY d.rid, d.stateCode
),
states AS (SELECT stateCode, count(*) AS tweets, CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score FROM scores GROUP BY stateCode)
SELECT CAST(row_number() OVER (ORDER BY sentiment_score DESC, stateCode) AS INTEGER) AS position, stateCode, tweets, sentiment_score
FROM states ORDER BY sentiment_score DESC, stateCode LIMIT 55"""

INDEX_UPSERT = f"""WITH {ARCHIVE_TWEETS},
latest AS (
  SELECT {TWEET_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_time DESC, line DESC) AS rn FROM archive_tweets
  ) WHERE rn = 1
)
SELECT {TWEET_COLS} FROM tweet_index WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT * FROM latest"""

# The SQL that states each job's result, by job name.
BY_JOB = {
    "archive_scan": ARCHIVE_SCAN,
    "decode_rejects": DECODE_REJECTS,
    "tweet_sentiment": TWEET_SENTIMENT,
    "tweet_passion": TWEET_PASSION,
    "tweet_emotion": TWEET_EMOTION,
    "word_scores": WORD_SCORES,
    "sentiment_by_id": SENTIMENT_BY_ID,
    "sentiment_by_join": SENTIMENT_BY_JOIN,
    "state_emotion": STATE_EMOTION,
    "state_mean_scores": STATE_MEAN_SCORES,
    "country_emotion": COUNTRY_EMOTION,
    "city_emotion": CITY_EMOTION,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION,
    "hashtag_sentiment": HASHTAG_SENTIMENT,
    "most_passionate": MOST_PASSIONATE,
    "most_positive": MOST_POSITIVE,
    "most_negative": MOST_NEGATIVE,
    "most_positive_lookup": MOST_POSITIVE_LOOKUP,
    "most_negative_lookup": MOST_NEGATIVE_LOOKUP,
    "states_by_passion": STATES_BY_PASSION,
    "states_by_sentiment": STATES_BY_SENTIMENT,
    "tweet_words": TWEET_WORDS,
    "repeated_ids": REPEATED_IDS,
    "archive_latest_tweets": ARCHIVE_LATEST_TWEETS,
    "mode_mismatch": MODE_MISMATCH,
    "lexicon_word_hits": LEXICON_WORD_HITS,
    "lexicon_coverage": LEXICON_COVERAGE,
    "words_by_score": WORDS_BY_SCORE,
    "harshest_and_nicest": HARSHEST_AND_NICEST,
    "unmatchable_lexicon_entries": UNMATCHABLE_LEXICON_ENTRIES,
    "lexicon_scan": LEXICON_SCAN,
    "status_ingest": STATUS_INGEST,
    "drop_retweets": DROP_RETWEETS,
    "located_tweets": LOCATED_TWEETS,
    "place_city_state": PLACE_CITY_STATE,
    "hashtag_sets": HASHTAG_SETS,
    "track_filter": TRACK_FILTER,
    "tracked_term_sentiment": TRACKED_TERM_SENTIMENT,
    "decode_records": DECODE_RECORDS,
    "index_query_scan": INDEX_QUERY_SCAN,
    "index_state_sentiment": INDEX_STATE_SENTIMENT,
    "index_upsert": INDEX_UPSERT,
}

# ---- streams (their final results over the whole input) -----------------------------------------

TOPIC_SCORED = TOPIC_TWEETS + r""",
topic_scored AS (
  SELECT t.*, CAST(coalesce(s.sentiment, 0) AS INTEGER) AS sentiment, CAST(coalesce(s.passion, 0) AS INTEGER) AS passion
  FROM topic_tweets t LEFT JOIN (
    SELECT rid, sum(l.score) AS sentiment, sum(abs(l.score)) AS passion
    FROM (SELECT rid, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS w FROM topic_tweets) x
    JOIN sentiment_lexicon l ON l.word = x.w GROUP BY rid
  ) s USING (rid)
)"""

STREAM_SENTIMENT = f"WITH {TOPIC_SCORED} SELECT {TWEET_COLS}, sentiment FROM topic_scored"

STREAM_STATE_EMOTION = f"""WITH {TOPIC_SCORED}
SELECT stateCode, count(*) AS tweets, CAST(sum(sentiment) AS BIGINT) AS sentiment, CAST(sum(passion) AS BIGINT) AS passion
FROM topic_scored GROUP BY stateCode"""

STREAM_STATE_LEADERBOARD = f"""WITH {TOPIC_SCORED},
means AS (SELECT stateCode, CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score FROM topic_scored GROUP BY stateCode)
SELECT CAST(row_number() OVER (ORDER BY sentiment_score DESC, stateCode) AS INTEGER) AS position, stateCode, sentiment_score
FROM means ORDER BY sentiment_score DESC, stateCode LIMIT 55"""

STREAM_HASHTAG_COUNTS = f"""WITH {TOPIC_TWEETS}
SELECT hashtag, count(*) AS tweets FROM (SELECT unnest(hashtags) AS hashtag FROM topic_tweets) GROUP BY hashtag"""

STREAM_DECODE_QUARANTINE = r"""
SELECT topic, partition, "offset", key, value,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT json_valid(value) THEN 'malformed' ELSE 'wrong_shape' END AS reason
FROM topic_messages
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
   OR NOT coalesce(json_type(value, '$.id') = 'VARCHAR' AND json_type(value, '$.text') = 'VARCHAR'
     AND json_type(value, '$.countryCode') = 'VARCHAR' AND json_type(value, '$.stateCode') = 'VARCHAR'
     AND json_type(value, '$.city') = 'VARCHAR' AND json_type(value, '$.retweet') = 'BOOLEAN'
     AND json_type(value, '$.hashtags') = 'ARRAY'
     AND len(list_filter(json_type(value, '$.hashtags[*]'), lambda x: x <> 'VARCHAR')) = 0, false)"""

STREAM_ARCHIVE = "SELECT value AS line FROM topic_messages WHERE value IS NOT NULL"

STREAM_INDEX_UPSERT = r"""
WITH docs AS (
  SELECT CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN json_extract_string(value, '$.id')
              ELSE CAST(json_extract(value, '$.id') AS VARCHAR) END AS id,
         value AS doc, timestamp, partition, "offset"
  FROM topic_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
)
SELECT id, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn FROM docs
) WHERE rn = 1"""

STREAM_TRACKED_TWEETS = f"""WITH {STATUS_TWEETS}, {_TERMS},
kept AS (
  SELECT * FROM status_toks
  WHERE (NOT EXISTS (SELECT 1 FROM terms WHERE len(toks) > 0) OR rid IN (SELECT rid FROM mentions)) AND NOT retweet
),
scores AS (
  SELECT k.rid, CAST(coalesce(sum(l.score), 0) AS INTEGER) AS sentiment
  FROM kept k LEFT JOIN (SELECT rid, unnest(wt) AS w FROM kept) t USING (rid)
  LEFT JOIN sentiment_lexicon l ON l.word = t.w GROUP BY k.rid
)
SELECT {TWEET_COLS}, sentiment FROM kept JOIN scores USING (rid)"""

STREAM_BUFFERED = f"WITH {STATUS_TWEETS} SELECT {TWEET_COLS} FROM status_tweets WHERE NOT retweet AND text IS NOT NULL"

# Stream jobs whose result SQL can state, by job name.
BY_STREAM_JOB = {
    "topic_scan": TOPIC_SCAN,
    "stream_tweets": TRACK_FILTER,
    "stream_tracked_tweets": STREAM_TRACKED_TWEETS,
    "stream_sentiment": STREAM_SENTIMENT,
    "stream_state_emotion": STREAM_STATE_EMOTION,
    "stream_state_leaderboard": STREAM_STATE_LEADERBOARD,
    "stream_hashtag_counts": STREAM_HASHTAG_COUNTS,
    "stream_decode_quarantine": STREAM_DECODE_QUARANTINE,
    "stream_archive": STREAM_ARCHIVE,
    "stream_index_upsert": STREAM_INDEX_UPSERT,
    "stream_buffered": STREAM_BUFFERED,
}

# ---- raw API payloads ---------------------------------------------------------------------------

_PAYLOADS = r"""
payload_checked AS (
  SELECT payload, received_at,
         CASE WHEN NOT json_valid(payload) THEN 'malformed'
              WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(payload, '$.id_str') = 'VARCHAR' AND json_type(payload, '$.text') = 'VARCHAR'
                AND json_type(payload, '$.retweeted') = 'BOOLEAN'
                AND json_type(payload, '$.place.country_code') = 'VARCHAR' AND json_type(payload, '$.place.place_type') = 'VARCHAR'
                AND json_type(payload, '$.place.full_name') = 'VARCHAR' AND json_type(payload, '$.place.name') = 'VARCHAR', false)
              THEN NULL ELSE 'wrong_shape' END AS reason
  FROM api_payloads
),
payload_rows AS (
  SELECT json_extract_string(payload, '$.id_str') AS id,
         json_extract_string(payload, '$.text') AS text,
         coalesce(list_sort(list_distinct(list_filter(
           CASE WHEN json_type(payload, '$.entities.hashtags') = 'ARRAY' THEN
             list_transform(json_extract(payload, '$.entities.hashtags[*]'),
               lambda h: CASE WHEN json_type(h, '$.text') = 'VARCHAR' THEN json_extract_string(h, '$.text') END)
           END, lambda t: t IS NOT NULL AND t <> ''))), []::VARCHAR[]) AS hashtags,
         CAST(json_extract(payload, '$.retweeted') AS BOOLEAN) AS retweet,
         json_extract_string(payload, '$.place.country_code') AS countryCode,
         json_extract_string(payload, '$.place.place_type') AS pt,
         json_extract_string(payload, '$.place.name') AS nm,
         string_split_regex(regexp_replace(json_extract_string(payload, '$.place.full_name'), '(\s*,\s*)+$', ''), '\s*,\s*') AS parts
  FROM payload_checked WHERE reason IS NULL
)"""

RAW_JSON_INGEST = f"""WITH {_PAYLOADS}
SELECT id, text, hashtags, retweet, countryCode,
       CASE WHEN len(parts) = 2 AND parts[1] = nm AND pt = 'city' THEN parts[2] ELSE '' END AS stateCode,
       CASE WHEN len(parts) = 2 AND parts[1] = nm AND pt = 'city' THEN parts[1] ELSE '' END AS city
FROM payload_rows"""

RAW_JSON_REJECTS = f"WITH {_PAYLOADS} SELECT payload, received_at, reason FROM payload_checked WHERE reason IS NOT NULL"

BY_JOB["raw_json_ingest"] = RAW_JSON_INGEST
BY_JOB["raw_json_rejects"] = RAW_JSON_REJECTS

# ---- added queries ------------------------------------------------------------------------------

STATUS_SCORED = STATUS_TWEETS.replace(
    "retweeted_status IS NOT NULL AS retweet,", "retweeted_status IS NOT NULL AS retweet, received_at,"
) + r""",
status_rows AS (SELECT row_number() OVER () AS rid, * FROM status_tweets),
status_scored AS (
  SELECT r.*, coalesce(s.sentiment, 0) AS sentiment, coalesce(s.passion, 0) AS passion
  FROM status_rows r LEFT JOIN (
    SELECT rid, sum(l.score) AS sentiment, sum(abs(l.score)) AS passion
    FROM (SELECT rid, unnest(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+')) AS w FROM status_rows) x
    JOIN sentiment_lexicon l ON l.word = x.w GROUP BY rid
  ) s USING (rid)
)"""

HOURLY_SENTIMENT = f"""WITH {STATUS_SCORED}
SELECT date_trunc('hour', received_at) AS hour, count(*) AS tweets, CAST(sum(sentiment) AS BIGINT) AS sentiment,
       CAST(sum(passion) AS BIGINT) AS passion, CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score
FROM status_scored GROUP BY 1"""

FEED_LATEST_STATUSES = f"""WITH {STATUS_SCORED}
SELECT {TWEET_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, text DESC NULLS LAST, retweet DESC,
    countryCode DESC, stateCode DESC, city DESC, hashtags DESC) AS rn FROM status_scored
) WHERE rn = 1"""

BY_JOB["hourly_sentiment"] = HOURLY_SENTIMENT
BY_JOB["feed_latest_statuses"] = FEED_LATEST_STATUSES


# ---- upkeep: stores, reach and lexicon ------------------------------------------------------------

STORE_DRIFT = f"""WITH {ARCHIVE_TWEETS}, {TOPIC_TWEETS.strip()},
archive_now AS (
  SELECT * FROM archive_tweets QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_time DESC, line DESC) = 1
),
topic_now AS (
  SELECT * FROM topic_tweets QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
),
held AS (
  SELECT 'topic' AS store, {TWEET_COLS} FROM topic_now
  UNION ALL SELECT 'archive', {TWEET_COLS} FROM archive_now
  UNION ALL SELECT 'index', id, text, list_sort(list_distinct(hashtags)), retweet, countryCode, stateCode, city FROM tweet_index
),
drift AS (
  SELECT id, bool_or(store = 'topic') AS in_topic, bool_or(store = 'archive') AS in_archive, bool_or(store = 'index') AS in_index,
         list_filter([
           CASE WHEN count(DISTINCT [text]) > 1 THEN 'text' END,
           CASE WHEN count(DISTINCT [hashtags]) > 1 THEN 'hashtags' END,
           CASE WHEN count(DISTINCT [retweet]) > 1 THEN 'retweet' END,
           CASE WHEN count(DISTINCT [countryCode]) > 1 THEN 'countryCode' END,
           CASE WHEN count(DISTINCT [stateCode]) > 1 THEN 'stateCode' END,
           CASE WHEN count(DISTINCT [city]) > 1 THEN 'city' END], lambda x: x IS NOT NULL) AS differing
  FROM held GROUP BY id
)
SELECT * FROM drift WHERE NOT (in_topic AND in_archive AND in_index) OR len(differing) > 0"""

RETWEET_REACH = """WITH reach AS (
  SELECT retweeted_status.id AS id, count(DISTINCT id) AS retweets FROM status_feed
  WHERE retweeted_status.id IS NOT NULL GROUP BY 1
),
latest AS (
  SELECT id, text FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, text DESC NULLS LAST) = 1
),
hits AS (
  SELECT t.id, sum(l.score) AS sentiment, sum(abs(l.score)) AS passion
  FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS w FROM latest) t
  JOIN checked_lexicon l ON l.word = t.w GROUP BY t.id
)
SELECT CAST(r.id AS VARCHAR) AS id, r.retweets, t.id IS NOT NULL AS in_feed,
       CASE WHEN t.id IS NOT NULL THEN CAST(coalesce(h.sentiment, 0) AS BIGINT) END AS sentiment,
       CASE WHEN t.id IS NOT NULL THEN CAST(coalesce(h.passion, 0) AS BIGINT) END AS passion
FROM reach r LEFT JOIN latest t USING (id) LEFT JOIN hits h ON h.id = r.id"""

LEXICON_CANDIDATES = f"""WITH {ARCHIVE_TWEETS},
latest AS (
  SELECT * FROM archive_tweets QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_time DESC, line DESC) = 1
),
used AS (SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM latest),
scored AS (
  SELECT u.id, coalesce(sum(l.score), 0) AS sentiment FROM used u LEFT JOIN checked_lexicon l USING (word) GROUP BY u.id
)
SELECT word, count(*) AS tweets, CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score
FROM (SELECT DISTINCT id, word FROM used) JOIN scored USING (id)
WHERE word NOT IN (SELECT word FROM checked_lexicon) GROUP BY word"""

STREAM_HOURLY_SENTIMENT = f"""WITH {STATUS_SCORED.replace("sentiment_lexicon", "checked_lexicon")}
SELECT date_trunc('hour', received_at) AS hour, count(*) AS tweets, CAST(sum(sentiment) AS BIGINT) AS sentiment,
       CAST(sum(passion) AS BIGINT) AS passion, CAST(sum(sentiment) AS DOUBLE) / count(*) AS sentiment_score,
       CAST(sum(passion) AS DOUBLE) / count(*) AS passion_score
FROM status_scored GROUP BY 1"""

BY_JOB["store_drift"] = STORE_DRIFT
BY_JOB["retweet_reach"] = RETWEET_REACH
BY_JOB["lexicon_candidates"] = LEXICON_CANDIDATES
BY_STREAM_JOB["stream_hourly_sentiment"] = STREAM_HOURLY_SENTIMENT
