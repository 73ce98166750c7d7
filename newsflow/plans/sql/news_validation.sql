-- Validity of each news document and the rules it breaks, in rule order.
WITH r AS (
    SELECT _id,
        list_filter([
            CASE WHEN id IS NULL THEN 'missing_id' END,
            CASE WHEN datetime IS NULL OR datetime <= 0 THEN 'bad_datetime' END,
            CASE WHEN coalesce(trim(headline, ' 	
'), '') = '' AND coalesce(trim(summary, ' 	
'), '') = '' THEN 'no_text' END,
            CASE WHEN coalesce(trim(related, ' 	
'), '') = '' THEN 'no_symbol' END,
            CASE WHEN url IS NULL OR NOT (lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%') THEN 'bad_url' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM news_docs
)
SELECT _id, len(reasons) = 0 AS valid, reasons FROM r
