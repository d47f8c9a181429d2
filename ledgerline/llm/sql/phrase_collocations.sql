-- Collocations from counting every word, pair and triple.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM split
), ones AS (
    SELECT lang, w1, count(*) AS f FROM places GROUP BY ALL
), twos AS (
    SELECT lang, w1, w2, count(*) AS f FROM places WHERE w2 IS NOT NULL GROUP BY ALL HAVING f >= 10
), threes AS (
    SELECT lang, w1, w2, w3, count(*) AS f FROM places WHERE w3 IS NOT NULL GROUP BY ALL HAVING f >= 10
), inside AS (
    SELECT lang, w1, w2, f FROM threes UNION ALL SELECT lang, w2, w3, f FROM threes
), cuts AS (
    SELECT p.lang, concat_ws(' ', p.w1, p.w2) AS phrase, p.f AS a, 1 AS cut, l.f AS l, r.f AS r
    FROM twos p
    JOIN ones l ON (l.lang, l.w1) = (p.lang, p.w1)
    JOIN ones r ON (r.lang, r.w1) = (p.lang, p.w2)
    ANTI JOIN inside i ON (i.lang, i.w1, i.w2) = (p.lang, p.w1, p.w2) AND 100 * i.f >= 50 * p.f
    UNION ALL
    SELECT p.lang, concat_ws(' ', p.w1, p.w2, p.w3), p.f, 1, l.f, r.f
    FROM threes p
    JOIN ones l ON (l.lang, l.w1) = (p.lang, p.w1)
    JOIN twos r ON (r.lang, r.w1, r.w2) = (p.lang, p.w2, p.w3)
    UNION ALL
    SELECT p.lang, concat_ws(' ', p.w1, p.w2, p.w3), p.f, 2, l.f, r.f
    FROM threes p
    JOIN twos l ON (l.lang, l.w1, l.w2) = (p.lang, p.w1, p.w2)
    JOIN ones r ON (r.lang, r.w1) = (p.lang, p.w3)
), weakest AS (
    SELECT *, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM ones GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
