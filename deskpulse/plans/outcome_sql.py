"""Reference SQL (DuckDB dialect) for the contact plan and the outcome reports.

Next messages are found by joining every pair with all later messages of its
customer, and contact days by a recursive walk: the direct statement of what
the Spark jobs do in spans and folds.
"""

from deskpulse.plans.conversation_sql import THREADS
from deskpulse.plans.reference_sql import PARSE, SCORED, TAGGED

PREDICTED_STATUS_OUTCOMES_SQL = "WITH " + TAGGED + r""",
pairs AS (
  SELECT *, """ + PARSE.format(c="created_at_support") + r""" AS at FROM decided2
),
said AS (SELECT *, """ + PARSE.format(c="created_at") + r""" AS at FROM tagged_customers),
nexts AS (
  SELECT p.tweet_id_support, any_value(p.channel) AS channel, any_value(p.issue_status) AS issue_status,
         arg_min(m.resolved, (m.at, m.tweet_id)) AS resolved
  FROM pairs p LEFT JOIN said m ON m.author_id = p.author_id_customer AND m.at > p.at
  WHERE p.at IS NOT NULL GROUP BY p.tweet_id_support
)
SELECT channel, issue_status,
       CASE WHEN resolved THEN 'resolved' WHEN NOT resolved THEN 'still open' ELSE 'silent' END AS outcome,
       count(*) AS pairs, count(*) / sum(count(*)) OVER (PARTITION BY channel, issue_status) AS share
FROM nexts GROUP BY channel, issue_status, outcome
"""

DAILY_CONTACT_PLAN_SQL = "WITH RECURSIVE " + TAGGED + r""",
landed AS (
  SELECT d.*, greatest(c.arrived_at, s.arrived_at)::TIMESTAMP::DATE AS day
  FROM decided2 d JOIN cleaned c ON c.tweet_id = d.tweet_id_customer JOIN cleaned s ON s.tweet_id = d.tweet_id_support
),
best AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY author_id_customer, day ORDER BY seq_customer, seq_support) = 1
),
walk AS (
  SELECT author_id_customer AS customer_id, min(day) AS contact_day FROM best GROUP BY 1
  UNION ALL
  SELECT customer_id, (SELECT min(day) FROM best b WHERE b.author_id_customer = w.customer_id AND b.day >= w.contact_day + 7)
  FROM walk w WHERE contact_day IS NOT NULL
)
SELECT contact_day, customer_id, tweet_id_customer, tweet_id_support, channel, issue_status, high_priority
FROM walk JOIN best ON author_id_customer = customer_id AND day = contact_day
"""

SUPPORT_CASES_SQL = "WITH RECURSIVE " + THREADS.rstrip().rstrip(",") + r""",
timed AS (
  SELECT c.*, t.root_id, """ + PARSE.format(c="c.created_at") + r""" AS sent,
    regexp_matches(lower(text), 'thank you|thanks|resolved|fixed|got it|sorted') AS done,
    CASE WHEN regexp_matches(lower(text), 'refund|money back|charged') THEN 'refund'
         WHEN regexp_matches(lower(text), 'login|password|authentication') THEN 'login issue'
         WHEN regexp_matches(lower(text), 'delivery|package|tracking') THEN 'delivery issue'
         WHEN regexp_matches(lower(text), 'cancel|unsubscribe') THEN 'cancellation'
         WHEN regexp_matches(lower(text), 'app|bug|crash|error') THEN 'technical issue' ELSE 'other' END AS issue
  FROM cleaned c JOIN threads t USING (tweet_id)
),
roots AS (SELECT * FROM timed WHERE tweet_id = root_id AND inbound AND sent IS NOT NULL),
firsts AS (SELECT root_id, arg_min(author_id, (sent, tweet_id)) AS brand, min(sent) AS sent FROM timed WHERE NOT inbound AND sent IS NOT NULL GROUP BY 1),
lasts AS (
  SELECT m.root_id, arg_max(m.done, (m.sent, m.tweet_id)) AS done, max(m.sent) AS sent
  FROM timed m JOIN roots r ON r.root_id = m.root_id AND r.author_id = m.author_id WHERE m.inbound AND m.sent IS NOT NULL GROUP BY 1
)
SELECT r.root_id, r.author_id AS customer_id, f.brand, r.issue,
       CASE WHEN f.brand IS NULL THEN 'unanswered' WHEN l.done THEN 'resolved' ELSE 'open' END AS status,
       r.sent AS opened_at, (epoch(f.sent) - epoch(r.sent))::BIGINT AS first_reply_seconds,
       CASE WHEN f.brand IS NOT NULL AND l.done THEN (epoch(l.sent) - epoch(r.sent))::BIGINT END AS resolution_seconds
FROM roots r JOIN lasts l USING (root_id) LEFT JOIN firsts f USING (root_id)
"""

AGENT_SCORECARD_SQL = "WITH " + TAGGED + r""",
signed AS (
  SELECT *, upper(regexp_extract(text_support, '(?s).*\^([A-Za-z]+)', 1)) AS agent FROM tagged
),
reacted AS (
  SELECT s.author_id_support AS brand, s.agent, s.tweet_id_support, s.author_id_customer,
         count(m.tweet_id) > 0 AS any_reaction, coalesce(bool_or(m.resolved), false) AS solved,
         coalesce(bool_or(m.customer_sentiment > s.customer_sentiment), false) AS better
  FROM signed s LEFT JOIN tagged_customers m
    ON m.in_response_to_tweet_id = s.tweet_id_support AND m.author_id = s.author_id_customer
  WHERE s.agent <> '' GROUP BY ALL
)
SELECT brand, agent, count(*) AS replies, count(DISTINCT author_id_customer) AS customers,
       count(*) FILTER (WHERE any_reaction) AS reacted, count(*) FILTER (WHERE solved) AS resolved,
       count(*) FILTER (WHERE better) AS improved
FROM reacted GROUP BY brand, agent
"""

ISSUE_SPIKES_SQL = "WITH " + SCORED + r""",
timed AS (SELECT *, """ + PARSE.format(c="created_at") + r""" AS sent FROM tagged_customers),
brands AS (SELECT DISTINCT author_id AS brand FROM replies WHERE """ + PARSE.format(c="created_at") + r""" IS NOT NULL),
handles AS (
  SELECT tweet_id, unnest(found) AS brand, generate_subscripts(found, 1) AS place
  FROM (SELECT tweet_id, regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1) AS found FROM timed WHERE sent IS NOT NULL)
),
owned AS (SELECT tweet_id, arg_min(brand, place) AS brand FROM handles JOIN brands USING (brand) GROUP BY tweet_id),
counts AS (
  SELECT brand, nature_of_support_request AS issue, date_trunc('hour', sent) AS hour, count(*) AS messages
  FROM timed JOIN owned USING (tweet_id) GROUP BY ALL
),
spans AS (
  SELECT c.*, coalesce(sum(p.messages), 0) / 168 AS expected
  FROM counts c LEFT JOIN counts p ON p.brand = c.brand AND p.issue = c.issue AND p.hour < c.hour AND p.hour >= c.hour - INTERVAL 168 HOUR
  WHERE c.hour >= (SELECT min(hour) FROM counts) + INTERVAL 168 HOUR GROUP BY ALL
)
SELECT *, messages >= 5 AND messages > 3 * expected AS spike FROM spans
"""

CUSTOMER_STATE_HISTORY_SQL = "WITH " + SCORED + r""",
said AS (
  SELECT author_id, """ + PARSE.format(c="created_at") + r""" AS sent, nature_of_support_request AS issue, sentiment_label, resolved
  FROM tagged_customers WHERE """ + PARSE.format(c="created_at") + r""" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY author_id, sent ORDER BY tweet_id DESC) = 1
),
changes AS (
  SELECT * FROM said
  QUALIFY (issue, sentiment_label, resolved) IS DISTINCT FROM lag((issue, sentiment_label, resolved)) OVER (PARTITION BY author_id ORDER BY sent)
)
SELECT author_id, sent AS valid_from, lead(sent) OVER (PARTITION BY author_id ORDER BY sent) AS valid_to, issue, sentiment_label, resolved
FROM changes
"""

# Held-out pairs with what became of them; the probability comes from the fitted model.
HELD_OUT_RESOLUTIONS_SQL = "WITH " + TAGGED + r""",
said AS (SELECT *, """ + PARSE.format(c="created_at") + r""" AS sent FROM tagged_customers),
pairs AS (
  SELECT *, """ + PARSE.format(c="created_at_support") + r""" AS sent FROM decided2
  WHERE """ + PARSE.format(c="created_at_support") + r""" <= (SELECT max(""" + PARSE.format(c="created_at") + r""") FROM cleaned) - INTERVAL 7 DAY
),
nexts AS (
  SELECT p.tweet_id_customer, p.tweet_id_support, p.sent, arg_min(m.resolved AND m.sent <= p.sent + INTERVAL 7 DAY, (m.sent, m.tweet_id)) AS resolved
  FROM pairs p LEFT JOIN said m ON m.author_id = p.author_id_customer AND m.sent > p.sent GROUP BY ALL
)
SELECT tweet_id_customer, tweet_id_support, coalesce(resolved, false) AS resolved_next FROM nexts
QUALIFY row_number() OVER (ORDER BY sent DESC, tweet_id_support DESC, tweet_id_customer DESC) <= ceil((SELECT count(*) FROM nexts) / 5)
"""
