-- Per symbol, counts of lex-a label by lex-b label over first stored copies.
WITH first_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, _id) AS rn,
               count(*) OVER (PARTITION BY id) AS n_copies
        FROM news_docs WHERE id IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT *, 1 AS n_copies FROM news_docs WHERE id IS NULL
), src AS (
    SELECT _id AS rid, concat_ws(' ', headline, summary) AS headline_summary, nullif(upper(trim(related, ' 	
')), '') AS symbol
    FROM first_copy WHERE nullif(upper(trim(related, ' 	
')), '') IS NOT NULL
), lex_a AS (
    SELECT DISTINCT term, label, weight FROM sentiment_lexicon WHERE model = 'lex-a'
), toks_a AS (
    SELECT rid, unnest(regexp_extract_all(lower(headline_summary), '[a-z]+')[1:512]) AS tok FROM src
), hits_a AS (
    SELECT t.rid,
           sum(CASE WHEN l.label = 'negative' THEN l.weight ELSE 0 END) AS hn,
           sum(CASE WHEN l.label = 'neutral' THEN l.weight ELSE 0 END) AS hu,
           sum(CASE WHEN l.label = 'positive' THEN l.weight ELSE 0 END) AS hp
    FROM toks_a t JOIN lex_a l ON l.term = t.tok
    GROUP BY t.rid
), bias_a AS (
    SELECT coalesce(max(CASE WHEN label = 'negative' THEN weight END), 0) AS bn,
           coalesce(max(CASE WHEN label = 'neutral' THEN weight END), 0) AS bu,
           coalesce(max(CASE WHEN label = 'positive' THEN weight END), 0) AS bp
    FROM lex_a WHERE term IS NULL
), logits_a AS (
    SELECT s.rid, b.bn + coalesce(h.hn, 0) AS neg, b.bu + coalesce(h.hu, 0) AS neu, b.bp + coalesce(h.hp, 0) AS pos
    FROM src s CROSS JOIN bias_a b LEFT JOIN hits_a h ON h.rid = s.rid
), labelled_a AS (
    SELECT rid,
           CASE WHEN neg >= neu AND neg >= pos THEN 'negative' WHEN neu >= pos THEN 'neutral' ELSE 'positive' END AS sentiment,
           1.0 / (exp(neg - greatest(neg, neu, pos)) + exp(neu - greatest(neg, neu, pos)) + exp(pos - greatest(neg, neu, pos))) AS score
    FROM logits_a
), lex_b AS (
    SELECT DISTINCT term, label, weight FROM sentiment_lexicon WHERE model = 'lex-b'
), toks_b AS (
    SELECT rid, unnest(regexp_extract_all(lower(headline_summary), '[a-z]+')[1:512]) AS tok FROM src
), hits_b AS (
    SELECT t.rid,
           sum(CASE WHEN l.label = 'negative' THEN l.weight ELSE 0 END) AS hn,
           sum(CASE WHEN l.label = 'neutral' THEN l.weight ELSE 0 END) AS hu,
           sum(CASE WHEN l.label = 'positive' THEN l.weight ELSE 0 END) AS hp
    FROM toks_b t JOIN lex_b l ON l.term = t.tok
    GROUP BY t.rid
), bias_b AS (
    SELECT coalesce(max(CASE WHEN label = 'negative' THEN weight END), 0) AS bn,
           coalesce(max(CASE WHEN label = 'neutral' THEN weight END), 0) AS bu,
           coalesce(max(CASE WHEN label = 'positive' THEN weight END), 0) AS bp
    FROM lex_b WHERE term IS NULL
), logits_b AS (
    SELECT s.rid, b.bn + coalesce(h.hn, 0) AS neg, b.bu + coalesce(h.hu, 0) AS neu, b.bp + coalesce(h.hp, 0) AS pos
    FROM src s CROSS JOIN bias_b b LEFT JOIN hits_b h ON h.rid = s.rid
), labelled_b AS (
    SELECT rid,
           CASE WHEN neg >= neu AND neg >= pos THEN 'negative' WHEN neu >= pos THEN 'neutral' ELSE 'positive' END AS sentiment,
           1.0 / (exp(neg - greatest(neg, neu, pos)) + exp(neu - greatest(neg, neu, pos)) + exp(pos - greatest(neg, neu, pos))) AS score
    FROM logits_b
)
SELECT s.symbol, a.sentiment AS label_a, b.sentiment AS label_b, count(*) AS n_articles
FROM src s JOIN labelled_a a USING (rid) JOIN labelled_b b USING (rid)
GROUP BY ALL
