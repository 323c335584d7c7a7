WITH spellings AS (
    SELECT reaction_term, count(*) AS reaction_rows,
           lower(trim(regexp_replace(reaction_term, '[\s\pZ]+', ' ', 'g'))) AS tidied
    FROM reactions
    GROUP BY reaction_term
    HAVING tidied != ''
)
SELECT reaction_term, reaction_rows, first(reaction_term) OVER by_use AS usual_term,
       first(reaction_rows) OVER by_use AS usual_rows
FROM spellings
WINDOW by_use AS (PARTITION BY tidied ORDER BY reaction_rows DESC, reaction_term)
QUALIFY reaction_term != usual_term
