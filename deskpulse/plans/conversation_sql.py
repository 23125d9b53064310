"""Reference SQL (DuckDB dialect) for the customer-timeline and thread jobs.

Written with plain per-customer windows and a recursive CTE, the direct
statement of what the Spark jobs compute with bucketed windows and
pointer-jumping joins.
"""

from deskpulse.plans.reference_sql import CLEANED, PARSE, SCORED, TAGGED

_ORDERED = r""",
ordered AS (
  SELECT *, """ + PARSE.format(c="created_at") + r""" AS created FROM customers
)"""

CUSTOMER_SESSIONS_SQL = "WITH " + CLEANED + _ORDERED + r""",
flag AS (
  SELECT *, CASE WHEN lag(created) OVER w IS NULL
                   OR epoch_us(created) - epoch_us(lag(created) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS st
  FROM ordered WINDOW w AS (PARTITION BY author_id ORDER BY created, tweet_id)
),
num AS (
  SELECT *, sum(st) OVER (PARTITION BY author_id ORDER BY created, tweet_id
                          ROWS UNBOUNDED PRECEDING) AS session_no
  FROM flag
)
SELECT author_id, session_no::INTEGER AS session_no, min(created) AS session_start,
       max(created) AS session_end, count(*) AS messages
FROM num GROUP BY author_id, session_no
"""

CUSTOMER_SENTIMENT_SHIFT_SQL = "WITH " + SCORED + r""",
o AS (
  SELECT author_id, customer_sentiment,
         row_number() OVER (PARTITION BY author_id ORDER BY """ + PARSE.format(c="created_at") + r""", tweet_id) AS r,
         count(*) OVER (PARTITION BY author_id) AS n
  FROM scored
),
fl AS (
  SELECT author_id, any_value(n) AS messages,
         max(customer_sentiment) FILTER (WHERE r = 1) AS first_sentiment,
         max(customer_sentiment) FILTER (WHERE r = n) AS last_sentiment
  FROM o WHERE n >= 2 GROUP BY author_id
)
SELECT author_id, messages, first_sentiment, last_sentiment,
       last_sentiment - first_sentiment AS shift, last_sentiment - first_sentiment > 0 AS improved
FROM fl
"""

ISSUE_TRANSITIONS_SQL = "WITH " + SCORED + r""",
t AS (
  SELECT author_id, nature_of_support_request AS to_issue,
         lag(nature_of_support_request) OVER w AS from_issue,
         lag(tweet_id) OVER w AS prev_id
  FROM tagged_customers
  WINDOW w AS (PARTITION BY author_id ORDER BY """ + PARSE.format(c="created_at") + r""", tweet_id)
)
SELECT from_issue, to_issue, count(*) AS transitions, count(DISTINCT author_id) AS customers
FROM t WHERE prev_id IS NOT NULL GROUP BY ALL
"""

THREADS = CLEANED + r""",
links AS (
  SELECT c.tweet_id, p.tweet_id AS parent
  FROM cleaned c LEFT JOIN cleaned p ON p.tweet_id = c.in_response_to_tweet_id
),
walk AS (
  SELECT tweet_id, tweet_id AS root_id, 0 AS depth FROM links WHERE parent IS NULL
  UNION ALL
  SELECT l.tweet_id, w.root_id, w.depth + 1 FROM links l JOIN walk w ON l.parent = w.tweet_id
),
threads AS (
  SELECT c.tweet_id, w.root_id, w.depth::INTEGER AS depth
  FROM cleaned c LEFT JOIN walk w USING (tweet_id)
),
rows AS (
  SELECT c.*, t.root_id, t.depth, """ + PARSE.format(c="c.created_at") + r""" AS created
  FROM cleaned c JOIN threads t USING (tweet_id) WHERE t.root_id IS NOT NULL
)"""

THREAD_RECONSTRUCTION_SQL = "WITH RECURSIVE " + THREADS + r"""
SELECT tweet_id, root_id, depth FROM threads
"""

THREAD_SUMMARY_SQL = "WITH RECURSIVE " + THREADS + r""",
agg AS (
  SELECT root_id, count(*) AS messages, count(*) FILTER (WHERE inbound = true) AS customer_messages,
         count(DISTINCT author_id) FILTER (WHERE inbound = false) AS brands,
         max(depth)::INTEGER AS max_depth, min(created) AS first_at, max(created) AS last_at,
         arg_max(coalesce(inbound = true, false), (created, tweet_id)) AS ends_with_customer
  FROM rows GROUP BY root_id
)
SELECT a.root_id, CASE WHEN c.inbound = true THEN c.author_id END AS customer_id,
       a.messages, a.customer_messages, a.brands, a.max_depth, a.first_at, a.last_at,
       a.ends_with_customer
FROM agg a LEFT JOIN cleaned c ON c.tweet_id = a.root_id
"""

CONVERSATION_TRANSCRIPTS_SQL = "WITH RECURSIVE " + THREADS + r"""
SELECT root_id,
       count(*) FILTER (WHERE inbound IS NOT NULL) AS turns,
       coalesce(string_agg(CASE WHEN inbound THEN 'Customer: ' ELSE 'Support_agent: ' END || text, chr(10)
                           ORDER BY created, depth, tweet_id) FILTER (WHERE inbound IS NOT NULL), '')
         AS transcript
FROM rows GROUP BY root_id
"""

CUSTOMER_PROFILE_SQL = "WITH " + TAGGED + r""",
act AS (
  SELECT author_id, count(*) AS messages FROM customers GROUP BY 1
),
pr AS (
  SELECT author_id_customer AS author_id, count(*) AS pairs,
         count(*) FILTER (WHERE NOT resolved) AS unresolved FROM tagged GROUP BY 1
),
ordered AS (SELECT *, """ + PARSE.format(c="created_at") + r""" AS created FROM customers),
flag AS (
  SELECT *, CASE WHEN lag(created) OVER w IS NULL
                   OR epoch_us(created) - epoch_us(lag(created) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS st
  FROM ordered WINDOW w AS (PARTITION BY author_id ORDER BY created, tweet_id)
),
ses AS (SELECT author_id, sum(st) AS sessions FROM flag GROUP BY 1),
sent AS (
  SELECT author_id, avg(customer_sentiment) AS mean_sentiment,
         CASE WHEN count(*) >= 2 THEN
           arg_max(customer_sentiment, (""" + PARSE.format(c="created_at") + r""", tweet_id))
           - arg_min(customer_sentiment, (""" + PARSE.format(c="created_at") + r""", tweet_id)) END
           AS sentiment_shift
  FROM scored GROUP BY 1
),
j AS (
  SELECT c.tweet_id, c.author_id,
         (epoch(""" + PARSE.format(c="s.created_at") + r""") - epoch(""" + PARSE.format(c="c.created_at") + r"""))::BIGINT AS d
  FROM customers c LEFT JOIN replies s ON s.in_response_to_tweet_id = c.tweet_id
),
br AS (
  SELECT author_id, count(*) FILTER (WHERE d IS NULL OR d > 3600) AS breached
  FROM (SELECT tweet_id, author_id, min(d) AS d FROM j GROUP BY 1, 2) GROUP BY 1
)
SELECT a.author_id, a.messages, coalesce(pr.pairs, 0) AS pairs,
       coalesce(pr.unresolved, 0) AS unresolved, coalesce(ses.sessions, 0) AS sessions,
       sent.mean_sentiment, sent.sentiment_shift, coalesce(br.breached, 0) AS breached,
       f.nature_of_support_request AS open_issue, f.channel AS open_channel
FROM act a LEFT JOIN pr USING (author_id) LEFT JOIN ses USING (author_id)
     LEFT JOIN sent USING (author_id) LEFT JOIN br USING (author_id)
     LEFT JOIN first_open f ON f.author_id_customer = a.author_id
"""
