WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
starts AS (
    SELECT doc_id, unnest(range(len(words))) AS word,
           unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3
    FROM split),
places AS (
    SELECT doc_id, word,
           CASE WHEN w1 = 'cc' AND w2 = 'by' THEN 'cc-by'
                WHEN w1 = 'general' AND w2 = 'public' AND w3 = 'license' THEN 'gpl'
                WHEN w1 = 'all' AND w2 = 'rights' AND w3 = 'reserved' THEN 'reserved' END AS label
    FROM starts)
SELECT doc_id, min(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word,
       max(word) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) AS found USING (doc_id)
GROUP BY doc_id
