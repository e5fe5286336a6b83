-- The places of the three license phrases, found word by word.
WITH texts AS (
    SELECT row_number() OVER () AS text_id, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), triples AS (
    SELECT text_id, unnest(range(len(words))) AS place, unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM texts
), places AS (
    SELECT text_id, place,
           CASE WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
                WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
                WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved' END AS label
    FROM triples
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (text_id)
GROUP BY text_id, doc_id, n_words
