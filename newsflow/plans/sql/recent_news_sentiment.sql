-- Lexicon sentiment of every news document published in the 72 hours before
-- 2024-02-01T00:00:00Z (epoch 1706745600 - 259200), model lex-a.
WITH recent AS (
    SELECT concat_ws(' ', headline, summary) AS headline_summary, related, datetime,
           row_number() OVER () AS rid
    FROM news_docs
    WHERE datetime >= 1706486400
), toks AS (
    SELECT rid, unnest(regexp_extract_all(lower(headline_summary), '[a-z]+')[1:512]) AS tok
    FROM recent
), lex AS (
    SELECT DISTINCT term, label, weight FROM sentiment_lexicon WHERE model = 'lex-a'
), hits AS (
    SELECT t.rid, l.label, sum(l.weight) AS w
    FROM toks t JOIN lex l ON l.term = t.tok
    GROUP BY t.rid, l.label
), logits AS (
    SELECT r.headline_summary, r.related, r.datetime,
           coalesce((SELECT max(weight) FROM lex WHERE term IS NULL AND label = 'negative'), 0)
             + coalesce((SELECT w FROM hits h WHERE h.rid = r.rid AND h.label = 'negative'), 0) AS neg,
           coalesce((SELECT max(weight) FROM lex WHERE term IS NULL AND label = 'neutral'), 0)
             + coalesce((SELECT w FROM hits h WHERE h.rid = r.rid AND h.label = 'neutral'), 0) AS neu,
           coalesce((SELECT max(weight) FROM lex WHERE term IS NULL AND label = 'positive'), 0)
             + coalesce((SELECT w FROM hits h WHERE h.rid = r.rid AND h.label = 'positive'), 0) AS pos
    FROM recent r
), best AS (
    SELECT *, greatest(neg, neu, pos) AS m FROM logits
)
SELECT headline_summary, related, datetime,
       CASE WHEN neg = m THEN 'negative' WHEN neu = m THEN 'neutral' ELSE 'positive' END AS sentiment,
       1.0 / (exp(neg - m) + exp(neu - m) + exp(pos - m)) AS score
FROM best
