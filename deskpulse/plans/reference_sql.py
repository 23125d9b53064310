"""Reference SQL (DuckDB dialect) stating what the message-log jobs return.

Each constant is a self-contained query over views named after the desk's
tables (``support_messages``, ``lexicon``, ``labelled_posts``,
``stop_words``).  The test suite runs them in DuckDB and compares the
results with the Spark jobs; they are a second, independent statement of
the rules, written with windows and joins instead of array expressions.
"""

# Cleaned messages: first delivered copy per id, then textless rows dropped.
CLEANED = r"""
cleaned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY seq) AS rn FROM support_messages)
  WHERE rn = 1 AND text IS NOT NULL
),
customers AS (SELECT * FROM cleaned WHERE inbound = true),
replies AS (SELECT * FROM cleaned WHERE inbound = false)
"""

# Lexicon sentiment per cleaned customer message, by token position windows.
SCORED = CLEANED + r""",
toks AS (
  SELECT tweet_id, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
  FROM (SELECT tweet_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+|!') AS t FROM customers)
),
lk AS (
  SELECT k.tweet_id, k.pos, k.tok, l.polarity, l.intensity,
         coalesce(l.is_modifier, false) AS is_mod, l.word IS NOT NULL AS is_lex
  FROM toks k LEFT JOIN lexicon l ON k.tok = lower(l.word)
),
nb AS (
  SELECT *, lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2,
         lag(is_mod, 1) OVER w AS pmod, lag(intensity, 1) OVER w AS pint,
         lead(is_lex, 1) OVER w AS nlex
  FROM lk WINDOW w AS (PARTITION BY tweet_id ORDER BY pos)
),
terms AS (
  SELECT *, is_lex AND NOT (is_mod AND coalesce(nlex, false)) AS is_term,
         coalesce(pmod, false) AS has_mod
  FROM nb
),
grp AS (
  SELECT *, sum(CASE WHEN is_term THEN 1 ELSE 0 END)
            OVER (PARTITION BY tweet_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS g
  FROM terms
),
bang AS (SELECT tweet_id, g, count(*) FILTER (WHERE tok = '!') AS nbang FROM grp WHERE g > 0 GROUP BY ALL),
vals AS (
  SELECT tweet_id, g, polarity, pint, has_mod,
         CASE WHEN has_mod THEN coalesce(p2 IN ('no', 'not', 'never'), false)
              ELSE coalesce(p1 IN ('no', 'not', 'never'), false) END AS neg
  FROM grp WHERE is_term
),
clamped AS (
  SELECT v.tweet_id, v.neg,
         greatest(-1.0, least(1.0,
           (CASE WHEN has_mod AND neg THEN polarity / pint WHEN has_mod THEN polarity * pint
                 ELSE polarity END) * pow(1.25, b.nbang))) AS c
  FROM vals v JOIN bang b USING (tweet_id, g)
),
score AS (
  SELECT tweet_id, round(avg(CASE WHEN neg THEN c * -0.5 ELSE c END), 9) AS s FROM clamped GROUP BY 1
),
scored AS (
  SELECT c.*, coalesce(s.s, 0.0) AS customer_sentiment
  FROM customers c LEFT JOIN score s USING (tweet_id)
),
tagged_customers AS (
  SELECT *,
    CASE WHEN customer_sentiment > 0.3 THEN 'positive'
         WHEN customer_sentiment < -0.3 THEN 'negative' ELSE 'neutral' END AS sentiment_label,
    CASE WHEN contains(lower(text), 'refund') OR contains(lower(text), 'money back')
              OR contains(lower(text), 'charged') THEN 'refund'
         WHEN contains(lower(text), 'login') OR contains(lower(text), 'password')
              OR contains(lower(text), 'authentication') THEN 'login issue'
         WHEN contains(lower(text), 'delivery') OR contains(lower(text), 'package')
              OR contains(lower(text), 'tracking') THEN 'delivery issue'
         WHEN contains(lower(text), 'cancel') OR contains(lower(text), 'unsubscribe') THEN 'cancellation'
         WHEN contains(lower(text), 'app') OR contains(lower(text), 'bug') OR contains(lower(text), 'crash')
              OR contains(lower(text), 'error') THEN 'technical issue'
         ELSE 'other' END AS nature_of_support_request,
    (contains(lower(text), 'thank you') OR contains(lower(text), 'thanks')
     OR contains(lower(text), 'resolved') OR contains(lower(text), 'fixed')
     OR contains(lower(text), 'got it') OR contains(lower(text), 'sorted')) AS resolved
  FROM scored
)
"""

PAIR_COLUMNS = r"""
  c.tweet_id AS tweet_id_customer, c.author_id AS author_id_customer, c.inbound AS inbound_customer,
  c.created_at AS created_at_customer, c.text AS text_customer,
  c.response_tweet_id AS response_tweet_id_customer,
  c.in_response_to_tweet_id AS in_response_to_tweet_id_customer,
  s.tweet_id AS tweet_id_support, s.author_id AS author_id_support, s.inbound AS inbound_support,
  s.created_at AS created_at_support, s.text AS text_support,
  s.response_tweet_id AS response_tweet_id_support,
  s.in_response_to_tweet_id AS in_response_to_tweet_id_support,
  c.seq AS seq_customer, s.seq AS seq_support
"""

TAGGED = SCORED + r""",
tagged AS (
  SELECT """ + PAIR_COLUMNS + r""",
    c.customer_sentiment, c.sentiment_label, c.nature_of_support_request, c.resolved
  FROM tagged_customers c JOIN replies s ON s.in_response_to_tweet_id = c.tweet_id
),
decided AS (
  SELECT *,
    CASE WHEN customer_sentiment < -0.4 OR nature_of_support_request IN ('refund', 'delivery issue')
           THEN 'scheduling_phone_call'
         WHEN customer_sentiment > 0.3 THEN 'email_reply' ELSE 'twitter_dm_reply' END AS channel
  FROM tagged WHERE NOT resolved
),
decided2 AS (
  SELECT *,
    CASE WHEN channel = 'email_reply' AND sentiment_label = 'positive' THEN 'resolved'
         WHEN channel = 'scheduling_phone_call' AND sentiment_label = 'negative' THEN 'escalated'
         ELSE 'pending customer reply' END AS issue_status,
    nature_of_support_request IN ('refund', 'delivery issue') AND sentiment_label = 'negative'
      AS high_priority
  FROM decided
),
first_open AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id_customer ORDER BY seq_customer, seq_support) AS rn
    FROM decided2) WHERE rn = 1
),
selected AS (SELECT * FROM first_open ORDER BY seq_customer, seq_support LIMIT 1000)
"""

BUILD_INTERACTIONS_SQL = "WITH " + CLEANED + r"""
SELECT """ + PAIR_COLUMNS + r"""
FROM customers c JOIN replies s ON s.in_response_to_tweet_id = c.tweet_id
"""

SCORE_SENTIMENT_SQL = "WITH " + SCORED + r"""
SELECT tweet_id, author_id, customer_sentiment FROM scored
"""

TAG_CUSTOMER_MESSAGES_SQL = "WITH " + SCORED + r"""
SELECT tweet_id, author_id, customer_sentiment, sentiment_label, nature_of_support_request, resolved
FROM tagged_customers
"""

TAG_INTERACTIONS_SQL = "WITH " + TAGGED + r"""
SELECT * FROM tagged
"""

OPEN_PAIR_ACTIONS_SQL = "WITH " + TAGGED + r"""
SELECT tweet_id_customer, tweet_id_support, author_id_customer, channel, issue_status, high_priority
FROM decided2
"""

OPEN_ISSUE_PER_CUSTOMER_SQL = "WITH " + TAGGED + r"""
SELECT author_id_customer AS customer_id, tweet_id_customer, tweet_id_support,
       nature_of_support_request AS issue, sentiment_label, customer_sentiment, channel
FROM first_open
"""

ACTION_MIX_SQL = "WITH " + TAGGED + r"""
SELECT channel, issue_status, count(*) AS actions, count(*) FILTER (WHERE high_priority) AS high_priority
FROM selected GROUP BY ALL
"""

HIGH_PRIORITY_QUEUE_SQL = "WITH " + TAGGED + r"""
SELECT author_id_customer AS customer_id, nature_of_support_request AS issue, customer_sentiment,
       channel, issue_status
FROM selected WHERE high_priority
"""

NEXT_BEST_ACTION_RULES_SQL = "WITH " + TAGGED + r"""
SELECT author_id_customer AS customer_id, channel,
  strftime(TIMESTAMP '2024-02-01 00:00:00'
           + to_minutes(5 + ((('0x' || substr(md5('42:send_time:' || author_id_customer), 1, 15))::BIGINT) % 26)),
           '%Y-%m-%dT%H:%M:%S.%fZ') AS send_time,
  CASE channel
    WHEN 'scheduling_phone_call' THEN 'We understand your concern about ' || nature_of_support_request
                                      || '. Let’s resolve this quickly over a call.'
    WHEN 'email_reply' THEN 'Thank you for reaching out regarding ' || nature_of_support_request
                            || '. We''ve sent you an email.'
    ELSE 'We’re on it! Please DM us more details about your ' || nature_of_support_request || '.' END
    AS message,
  'Based on ' || sentiment_label || ' sentiment and support topic ''' || nature_of_support_request
    || ''', ' || channel || ' is best.' AS reasoning,
  concat_ws(chr(10), 'Customer: ' || text_customer, 'Support_agent: ' || text_support) AS chat_log,
  issue_status
FROM selected
"""

EXPORT_RESULT_CSV_SQL = NEXT_BEST_ACTION_RULES_SQL

EXPORT_ACTIONS_JSON_SQL = (
    "SELECT customer_id, channel, send_time, message, reasoning FROM ("
    + NEXT_BEST_ACTION_RULES_SQL + ")"
)

OUTCOME_SUMMARY_SQL = "WITH " + TAGGED + r""",
actions AS (
  SELECT *, CASE WHEN channel = 'email_reply' AND sentiment_label = 'positive' THEN 'resolved'
                 WHEN channel = 'scheduling_phone_call' AND sentiment_label = 'negative' THEN 'escalated'
                 ELSE 'pending customer reply' END AS st FROM selected
)
SELECT 'resolved_pairs_excluded' AS metric, count(*) FILTER (WHERE resolved) AS value FROM tagged
UNION ALL SELECT 'unresolved_pairs', count(*) FILTER (WHERE NOT resolved) FROM tagged
UNION ALL SELECT 'customers_with_open_issue', count(DISTINCT author_id_customer) FILTER (WHERE NOT resolved) FROM tagged
UNION ALL SELECT 'customers_actioned', count(*) FROM selected
UNION ALL SELECT 'status:' || st, count(*) FROM actions GROUP BY st
"""

COUNT_WORDS_SQL = "WITH " + CLEANED + r"""
SELECT tweet_id,
  len(regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+'))::BIGINT AS chat_length
FROM customers
"""

SPLIT_BY_DIRECTION_COUNTS_SQL = r"""
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY seq) AS rn FROM support_messages)
  WHERE rn = 1
),
d AS (SELECT CASE WHEN inbound THEN 'customer' WHEN NOT inbound THEN 'support' ELSE 'unknown' END AS direction, * FROM support_messages),
f AS (SELECT CASE WHEN inbound THEN 'customer' WHEN NOT inbound THEN 'support' ELSE 'unknown' END AS direction, * FROM firsts)
SELECT r.direction, r.raw, coalesce(x.deduped, 0) AS deduped, coalesce(x.cleaned, 0) AS cleaned
FROM (SELECT direction, count(*) AS raw FROM d GROUP BY 1) r
LEFT JOIN (SELECT direction, count(*) AS deduped, count(*) FILTER (WHERE text IS NOT NULL) AS cleaned
           FROM f GROUP BY 1) x USING (direction)
"""

# --- service reports -------------------------------------------------------

PARSE = "try_strptime({c}, '%a %b %d %H:%M:%S +0000 %Y')"

ISSUE_SENTIMENT_MATRIX_SQL = "WITH " + TAGGED + r"""
SELECT nature_of_support_request AS issue, sentiment_label, count(*) AS pairs,
       count(*) FILTER (WHERE NOT resolved) AS unresolved, count(DISTINCT author_id_customer) AS customers
FROM tagged GROUP BY ALL
"""

BRAND_REPLY_SUMMARY_SQL = "WITH " + TAGGED + r""",
b AS (SELECT author_id AS brand, count(*) AS replies FROM replies GROUP BY 1),
p AS (SELECT author_id_support AS brand, count(DISTINCT tweet_id_customer) AS answered,
             count(DISTINCT author_id_customer) AS customers,
             count(*) FILTER (WHERE NOT resolved) AS open_pairs
      FROM tagged GROUP BY 1)
SELECT b.brand, b.replies, coalesce(p.answered, 0) AS answered, coalesce(p.customers, 0) AS customers,
       coalesce(p.open_pairs, 0) AS open_pairs
FROM b LEFT JOIN p USING (brand)
"""

UNANSWERED_CUSTOMER_MESSAGES_SQL = "WITH " + SCORED + r"""
SELECT tweet_id, author_id, created_at, nature_of_support_request AS issue
FROM tagged_customers c
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.in_response_to_tweet_id = c.tweet_id)
"""

MULTI_REPLY_MESSAGES_SQL = "WITH " + CLEANED + r"""
SELECT c.tweet_id, c.author_id, count(*) AS replies, count(DISTINCT s.author_id) AS brands
FROM customers c JOIN replies s ON s.in_response_to_tweet_id = c.tweet_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

DANGLING_REPLIES_SQL = r"""
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY seq) AS rn FROM support_messages)
  WHERE rn = 1
)
SELECT tweet_id, author_id, inbound, in_response_to_tweet_id FROM firsts f
WHERE in_response_to_tweet_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM support_messages m WHERE m.tweet_id = f.in_response_to_tweet_id)
"""

DUPLICATE_DELIVERIES_SQL = r"""
SELECT tweet_id, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(text IS NULL, seq) AS lost,
       count(DISTINCT coalesce(text, chr(0) || 'null')) > 1 AS texts_differ
FROM support_messages GROUP BY tweet_id HAVING count(*) >= 2
"""

CUSTOMER_ACTIVITY_SQL = "WITH " + TAGGED + r""",
m AS (SELECT author_id, count(*) AS messages, count(DISTINCT nature_of_support_request) AS issues,
             min(""" + PARSE.format(c="created_at") + r""") AS first_at,
             max(""" + PARSE.format(c="created_at") + r""") AS last_at
      FROM tagged_customers GROUP BY 1),
p AS (SELECT author_id_customer AS author_id, count(*) AS pairs,
             count(*) FILTER (WHERE NOT resolved) AS unresolved FROM tagged GROUP BY 1)
SELECT author_id, messages, coalesce(pairs, 0) AS pairs, coalesce(unresolved, 0) AS unresolved,
       issues, first_at, last_at
FROM m LEFT JOIN p USING (author_id)
"""

LATENCIES = CLEANED + r""",
lat AS (
  SELECT s.author_id AS brand,
         (epoch(""" + PARSE.format(c="s.created_at") + r""") - epoch(""" + PARSE.format(c="c.created_at") + r"""))::BIGINT AS latency
  FROM customers c JOIN replies s ON s.in_response_to_tweet_id = c.tweet_id
),
lat_ok AS (SELECT * FROM lat WHERE latency IS NOT NULL),
ranked AS (
  SELECT brand, latency, row_number() OVER (PARTITION BY brand ORDER BY latency) AS r,
         count(*) OVER (PARTITION BY brand) AS n
  FROM lat_ok
)
"""

REPLY_LATENCY_BY_BRAND_SQL = "WITH " + LATENCIES + r"""
SELECT brand, max(n) AS pairs,
       max(latency) FILTER (WHERE r = ceil(0.5 * n)) AS p50,
       max(latency) FILTER (WHERE r = ceil(0.9 * n)) AS p90,
       max(latency) AS max_latency
FROM ranked GROUP BY brand
"""

DAILY_ISSUE_TREND_SQL = "WITH " + SCORED + r"""
SELECT CAST(""" + PARSE.format(c="created_at") + r""" AS DATE) AS day, nature_of_support_request AS issue,
       count(*) AS messages, count(*) FILTER (WHERE NOT resolved) AS unresolved
FROM tagged_customers WHERE """ + PARSE.format(c="created_at") + r""" IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY seq) AS rn FROM support_messages)
  WHERE rn = 1
),
t AS (SELECT *, """ + PARSE.format(c="created_at") + r""" AS cts FROM firsts),
l AS (SELECT cts, (epoch_us(arrived_at) - epoch_us(cts::TIMESTAMPTZ)) / 1000000.0 AS lag
      FROM t WHERE cts IS NOT NULL)
SELECT CAST(cts AS DATE) AS created_date, count(*) AS messages,
       count(*) FILTER (WHERE lag > 86400) AS late_messages, max(lag) / 3600.0 AS max_lag_hours
FROM l GROUP BY 1
"""

FIRST_RESPONSE_BREACHES_SQL = "WITH " + CLEANED + r""",
j AS (
  SELECT c.tweet_id, c.author_id, s.tweet_id AS rid, s.author_id AS rauthor,
         (epoch(""" + PARSE.format(c="s.created_at") + r""") - epoch(""" + PARSE.format(c="c.created_at") + r"""))::BIGINT AS d
  FROM customers c LEFT JOIN replies s ON s.in_response_to_tweet_id = c.tweet_id
),
b AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY d NULLS LAST, rid) AS rn FROM j
)
SELECT tweet_id, author_id, CASE WHEN rid IS NULL THEN NULL ELSE rauthor END AS first_brand,
       d AS first_reply_seconds, (d IS NULL OR d > 3600) AS breached
FROM b WHERE rn = 1
"""

BRAND_HOURLY_LOAD_SQL = "WITH " + CLEANED + r""",
r AS (SELECT author_id AS brand, date_trunc('hour', """ + PARSE.format(c="created_at") + r""") AS hour,
             in_response_to_tweet_id FROM replies)
SELECT brand, hour, count(*) AS replies, count(DISTINCT c.author_id) AS customers_answered
FROM r LEFT JOIN customers c ON c.tweet_id = r.in_response_to_tweet_id
WHERE hour IS NOT NULL GROUP BY ALL
"""

SENTIMENT_HISTOGRAM_SQL = "WITH " + SCORED + r"""
SELECT CASE WHEN customer_sentiment >= 1.0 THEN 0.9 ELSE floor(customer_sentiment * 10) / 10.0 END AS bucket,
       resolved, count(*) AS messages
FROM tagged_customers GROUP BY ALL
"""

REPORT_TAIL = r"""
conf AS (SELECT truth, pred, count(*) AS n FROM judged GROUP BY ALL),
labels AS (SELECT truth AS label FROM conf UNION SELECT pred FROM conf),
cls AS (
  SELECT l.label,
    coalesce((SELECT sum(n) FROM conf WHERE truth = l.label AND pred = l.label), 0) AS tp,
    coalesce((SELECT sum(n) FROM conf WHERE pred = l.label), 0) AS pn,
    coalesce((SELECT sum(n) FROM conf WHERE truth = l.label), 0) AS support
  FROM labels l
),
m AS (
  SELECT label, CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support, tp FROM cls
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT sum(support) AS n, sum(tp) AS correct FROM f)
SELECT label, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', correct / n, correct / n, correct / n, n::BIGINT FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f
"""

CHANNEL_RULE_VS_PROSE_REPORT_SQL = "WITH " + TAGGED + r""",
judged AS (
  SELECT channel AS truth,
         CASE WHEN sentiment_label = 'negative' OR nature_of_support_request IN ('refund', 'delivery issue')
                THEN 'scheduling_phone_call'
              WHEN sentiment_label = 'positive' THEN 'email_reply' ELSE 'twitter_dm_reply' END AS pred
  FROM decided
),""" + REPORT_TAIL

QUARANTINE_BAD_MESSAGES_SQL = r"""
WITH m AS (
  SELECT s.*, min(seq) OVER (PARTITION BY tweet_id) AS first_seq FROM support_messages s
),
r AS (
  SELECT seq, tweet_id, 'repeat_delivery' AS reason FROM m WHERE seq > first_seq
  UNION ALL SELECT seq, tweet_id, 'null_text' FROM m WHERE text IS NULL
  UNION ALL SELECT seq, tweet_id, 'null_inbound' FROM m WHERE inbound IS NULL
  UNION ALL SELECT seq, tweet_id, 'bad_created_at' FROM m WHERE """ + PARSE.format(c="created_at") + r""" IS NULL
  UNION ALL SELECT seq, tweet_id, 'dangling_reply' FROM m
    WHERE in_response_to_tweet_id IS NOT NULL
      AND in_response_to_tweet_id NOT IN (SELECT tweet_id FROM support_messages)
)
SELECT * FROM r
"""

# --- labelled posts and text features --------------------------------------

WS = r"\s\p{Z}\x0b\x1c-\x1f\x85"

CLEAN_POSTS = r"""
clean AS (
  SELECT post_id,
    regexp_replace(lower(regexp_replace(regexp_replace(body, 'http[^""" + WS + r"""]+', '', 'g'),
                                       '[^a-zA-Z""" + WS + r"""]', '', 'g')),
                   '^[""" + WS + r"""]+|[""" + WS + r"""]+$', '', 'g') AS clean_body,
    mbti
  FROM labelled_posts WHERE body IS NOT NULL AND mbti IS NOT NULL
)
"""

CLEAN_POST_TEXT_SQL = "WITH " + CLEAN_POSTS + "SELECT * FROM clean"

POST_CLASS_COUNTS_SQL = "WITH " + CLEAN_POSTS + r"""
SELECT mbti, count(*) AS posts, row_number() OVER (ORDER BY count(*) DESC, mbti)::INTEGER AS rank
FROM clean GROUP BY mbti
"""

SMALLEST_CLASS_SQL = "WITH " + CLEAN_POSTS + r"""
SELECT mbti, count(*) AS posts FROM clean GROUP BY mbti ORDER BY posts, mbti LIMIT 1
"""

DISTINCT_LABELS_SQL = "WITH " + CLEAN_POSTS + "SELECT DISTINCT mbti FROM clean"

FILTER_FREQUENT_CLASSES_SQL = "WITH " + CLEAN_POSTS + r"""
SELECT * FROM clean WHERE mbti IN (SELECT mbti FROM clean GROUP BY mbti HAVING count(*) > 200)
"""

BALANCED_CLASS_WEIGHTS_SQL = "WITH " + CLEAN_POSTS + r""",
f AS (SELECT * FROM clean WHERE mbti IN (SELECT mbti FROM clean GROUP BY mbti HAVING count(*) > 200)),
c AS (SELECT mbti, count(*) AS posts FROM f GROUP BY mbti)
SELECT mbti, posts, (SELECT count(*) FROM f)::DOUBLE / ((SELECT count(*) FROM c) * posts) AS weight FROM c
"""

DUPLICATE_POST_BODIES_SQL = "WITH " + CLEAN_POSTS + r"""
SELECT clean_body, count(*) AS posts, count(DISTINCT mbti) AS labels, min(post_id) AS first_post
FROM clean WHERE clean_body <> '' GROUP BY clean_body HAVING count(*) >= 2
"""

TFIDF = r"""
tf AS (SELECT id, term, count(*) AS c FROM {toks} GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT tf.id, tf.term, c * (ln((1.0 + (SELECT n FROM nrows)) / (1.0 + df)) + 1.0) AS raw
      FROM tf JOIN dfs USING (term) WHERE term IN (SELECT term FROM vocab))
SELECT id AS {out_id}, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM w
"""

TFIDF_VECTORS_SQL = "WITH " + CLEANED + r""",
nrows AS (SELECT count(*) AS n FROM customers),
toks AS (SELECT tweet_id AS id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
         FROM customers),
vocab AS (SELECT DISTINCT term FROM toks),
""" + TFIDF.format(out_id="tweet_id", toks="toks")

POST_TOKENS = CLEAN_POSTS + r""",
nrows AS (SELECT count(*) AS n FROM clean),
toks AS (
  SELECT * FROM (SELECT post_id AS id, unnest(regexp_extract_all(lower(clean_body), '[\p{L}\p{N}_]{2,}')) AS term
                 FROM clean)
  WHERE term NOT IN (SELECT lower(word) FROM stop_words)
),
alltf AS (SELECT id, term, count(*) AS c FROM toks GROUP BY ALL),
vocab AS (
  SELECT term, sum(c) AS total, count(*) AS df FROM alltf GROUP BY term ORDER BY total DESC, term LIMIT 10000
)
"""

TFIDF_CAPPED_VECTORS_SQL = "WITH " + POST_TOKENS + "," + TFIDF.format(out_id="post_id", toks="toks")

POST_VOCABULARY_SQL = "WITH " + POST_TOKENS + r"""
SELECT term, total, df, ln((1.0 + (SELECT n FROM nrows)) / (1.0 + df)) + 1.0 AS idf,
       row_number() OVER (ORDER BY total DESC, term)::INTEGER AS rank
FROM vocab
"""

TOP_TERMS_PER_ISSUE_SQL = "WITH " + SCORED + r""",
nrows AS (SELECT count(*) AS n FROM customers),
ftoks AS (SELECT tweet_id AS id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
          FROM customers),
vocab AS (SELECT DISTINCT term FROM ftoks),
weights AS (WITH """ + TFIDF.format(out_id="id", toks="ftoks") + r"""),
scores AS (
  SELECT nature_of_support_request AS issue, term, sum(weight) AS score
  FROM weights JOIN tagged_customers ON tagged_customers.tweet_id = weights.id GROUP BY ALL
)
SELECT issue, rank, term, score FROM (
  SELECT *, row_number() OVER (PARTITION BY issue ORDER BY round(score, 9) DESC, term)::INTEGER AS rank FROM scores)
WHERE rank <= 10
"""

TOP_TERMS_PER_TYPE_SQL = "WITH " + POST_TOKENS + r""",
totals AS (SELECT c.mbti, t.term, count(*) AS total FROM toks t JOIN clean c ON c.post_id = t.id GROUP BY ALL)
SELECT mbti, rank, term, total FROM (
  SELECT *, row_number() OVER (PARTITION BY mbti ORDER BY total DESC, term)::INTEGER AS rank FROM totals)
WHERE rank <= 10
"""

# The tagged stage table kept by the stage refresh: pair key and tags.
TAGGED_STAGE_SQL = "WITH " + TAGGED + r"""
SELECT tweet_id_customer, tweet_id_support, customer_sentiment, sentiment_label,
       nature_of_support_request, resolved
FROM tagged
"""

# The per-customer case table: counts and the tags of the latest pair.
CUSTOMER_STATE_SQL = "WITH " + TAGGED + r"""
SELECT author_id_customer AS customer_id, count(*) AS pairs,
       count(*) FILTER (WHERE NOT resolved) AS open_pairs,
       arg_max(nature_of_support_request, (seq_customer, seq_support)) AS latest_issue,
       arg_max(sentiment_label, (seq_customer, seq_support)) AS latest_label,
       arg_max(resolved, (seq_customer, seq_support)) AS latest_resolved
FROM tagged GROUP BY 1
"""
