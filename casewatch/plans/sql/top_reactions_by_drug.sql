WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
), leading_reactions AS (
    SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY count(*) DESC, reaction_term)::INT AS rank,
           reaction_term, count(*) AS n
    FROM matched JOIN reactions USING (report_id)
    WHERE drug_role = '1' AND reaction_term IS NOT NULL
    GROUP BY slug, reaction_term
    QUALIFY rank <= 15
)
SELECT * FROM leading_reactions
