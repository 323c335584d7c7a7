WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
), kpis AS (
    SELECT ord, slug, coalesce(label, slug) AS label,
           count(DISTINCT report_id) AS total_reports,
           count(DISTINCT report_id) FILTER (serious) AS serious_reports,
           count(DISTINCT report_id) FILTER (serious_death) AS death_reports,
           ((2000 * serious_reports + total_reports) // nullif(2 * total_reports, 0))::DOUBLE / 10 AS pct_serious
    FROM watchlist LEFT JOIN matched USING (slug)
    GROUP BY ord, slug, watchlist.label
), leading_reactions AS (
    SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY count(*) DESC, reaction_term)::INT AS rank,
           reaction_term, count(*) AS n
    FROM matched JOIN reactions USING (report_id)
    WHERE drug_role = '1' AND reaction_term IS NOT NULL
    GROUP BY slug, reaction_term
    QUALIFY rank <= 15
), cards AS (
    SELECT ord, slug,
           regexp_replace(split_part(label, '(', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name,
           regexp_replace(replace(split_part(label, '(', 2), ')', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS drug_class,
           total_reports, coalesce(pct_serious, 0) AS pct_serious, death_reports AS deaths,
           coalesce(array_to_string(list_transform(regexp_extract_all(reaction_term, '\pL+|\PL+'),
                    lambda run: upper(run[1]) || lower(run[2:])), ''), '—') AS top_reaction
    FROM kpis LEFT JOIN (SELECT * FROM leading_reactions WHERE rank = 1) USING (slug)
)
SELECT * EXCLUDE (ord) FROM cards
