"""Reference DuckDB SQL that computes the expected output of a report in ``queries`` without any pruning."""

STRONGEST_PHRASES = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), places AS (
    SELECT lang, words, generate_subscripts(words, 1) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), totals AS (
    SELECT lang, count(*) AS n FROM places GROUP BY lang
), frequent AS (
    SELECT lang, array_to_string(words[1:size], ' ') AS phrase, size, count(*) AS a
    FROM (SELECT lang, words, generate_subscripts(words, 1) AS size
          FROM (SELECT lang, words[place:place + 4] AS words FROM places))
    GROUP BY ALL HAVING a >= 100
), cuts AS (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS cut FROM frequent
), inner_parts AS (
    SELECT lang, a, array_to_string(words[cut:last], ' ') AS phrase
    FROM (SELECT *, unnest(range(cut + 1, size + 1)) AS last FROM cuts) WHERE last - cut + 1 < size
), scored AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, rest.a AS r, n,
        (1000::HUGEINT * c.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.phrase = array_to_string(c.words[1:cut], ' ')
    JOIN frequent rest ON rest.lang = c.lang AND rest.phrase = array_to_string(c.words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s
WHERE NOT EXISTS (SELECT 1 FROM inner_parts i WHERE i.lang = s.lang AND i.phrase = s.phrase AND i.a >= s.a)
QUALIFY rank <= 2000
"""
