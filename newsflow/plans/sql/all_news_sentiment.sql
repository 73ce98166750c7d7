-- Every news document scored with lex-a, whatever its publication time.
WITH src AS (
    SELECT _id AS rid, concat_ws(' ', headline, summary) AS headline_summary, related, datetime FROM news_docs
), lex AS (
    SELECT DISTINCT term, label, weight FROM sentiment_lexicon WHERE model = 'lex-a'
), toks AS (
    SELECT rid, unnest(regexp_extract_all(lower(headline_summary), '[a-z]+')[1:512]) AS tok FROM src
), hits AS (
    SELECT t.rid,
           sum(CASE WHEN l.label = 'negative' THEN l.weight ELSE 0 END) AS hn,
           sum(CASE WHEN l.label = 'neutral' THEN l.weight ELSE 0 END) AS hu,
           sum(CASE WHEN l.label = 'positive' THEN l.weight ELSE 0 END) AS hp
    FROM toks t JOIN lex l ON l.term = t.tok
    GROUP BY t.rid
), bias AS (
    SELECT coalesce(max(CASE WHEN label = 'negative' THEN weight END), 0) AS bn,
           coalesce(max(CASE WHEN label = 'neutral' THEN weight END), 0) AS bu,
           coalesce(max(CASE WHEN label = 'positive' THEN weight END), 0) AS bp
    FROM lex WHERE term IS NULL
), logits AS (
    SELECT s.rid, b.bn + coalesce(h.hn, 0) AS neg, b.bu + coalesce(h.hu, 0) AS neu, b.bp + coalesce(h.hp, 0) AS pos
    FROM src s CROSS JOIN bias b LEFT JOIN hits h ON h.rid = s.rid
), labelled AS (
    SELECT rid,
           CASE WHEN neg >= neu AND neg >= pos THEN 'negative' WHEN neu >= pos THEN 'neutral' ELSE 'positive' END AS sentiment,
           1.0 / (exp(neg - greatest(neg, neu, pos)) + exp(neu - greatest(neg, neu, pos)) + exp(pos - greatest(neg, neu, pos))) AS score
    FROM logits
)
SELECT s.headline_summary, s.related, s.datetime, l.sentiment, l.score
FROM src s JOIN labelled l USING (rid)
