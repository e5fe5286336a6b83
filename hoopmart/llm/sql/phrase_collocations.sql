-- Counts every phrase of up to five words, without any pruning.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS phrase
    FROM split, range(1, 6) AS sizes(size)
),
frequent AS MATERIALIZED (SELECT lang, phrase, count(*) AS f FROM occurrences GROUP BY ALL HAVING count(*) >= 100),
spans AS (
    SELECT lang, phrase[first:last] AS phrase, f
    FROM frequent, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE first < last AND last <= len(frequent.phrase) AND last - first + 1 < len(frequent.phrase)
),
candidates AS (
    SELECT * FROM frequent AS own
    WHERE len(phrase) > 1
        AND NOT EXISTS (FROM spans WHERE spans.lang = own.lang AND spans.phrase = own.phrase AND spans.f >= own.f)
),
cuts AS (SELECT lang, phrase, f AS a, unnest(range(1, len(phrase))) AS k FROM candidates),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.phrase, ' ') AS joined, a, head.f AS l, tail.f AS r, n, k,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = cuts.phrase[1:k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.phrase = cuts.phrase[k + 1:]
),
weakest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, joined ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, joined) AS rank,
    joined AS phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
