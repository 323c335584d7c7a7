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
), leading_drugs AS (
    SELECT row_number() OVER (ORDER BY total_reports DESC, ord)::INT AS rank,
           regexp_replace(split_part(label, '(', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS drug,
           total_reports AS count,
           coalesce(round_even(1000 * total_reports / nullif(max(total_reports) OVER (), 0), 0) / 10, 0) AS pct
    FROM kpis
    QUALIFY rank <= 5
), leading_terms AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, reaction_term)::INT AS rank,
           array_to_string(list_transform(regexp_extract_all(reaction_term, '\pL+|\PL+'),
                           lambda run: upper(run[1]) || lower(run[2:])), '') AS reaction,
           count(*) AS count,
           round_even(10000 * count(*) / (SELECT count(*) FROM reports), 0) / 100 AS pct
    FROM reports JOIN drugs USING (report_id) JOIN reactions USING (report_id)
    WHERE drug_role = '1' AND reaction_term IS NOT NULL
    GROUP BY reaction_term
    QUALIFY rank <= 10
), newest AS (
    SELECT row_number() OVER (ORDER BY receipt_date DESC, safety_report_id, drug_id, reaction_id)::INT AS rank,
           if(medicinal_product = '', '—',
              array_to_string(list_transform(regexp_extract_all(medicinal_product, '\pL+|\PL+'),
                              lambda run: upper(run[1]) || lower(run[2:])), '')) AS drug,
           if(reaction_term = '', '—',
              array_to_string(list_transform(regexp_extract_all(reaction_term, '\pL+|\PL+'),
                              lambda run: upper(run[1]) || lower(run[2:])), '')) AS reaction,
           receipt_date::VARCHAR AS date, serious IS TRUE AS serious, serious_death IS TRUE AS fatal,
           NULL::VARCHAR AS outcome
    FROM reports JOIN drugs USING (report_id) JOIN reactions USING (report_id)
    WHERE drug_role = '1' AND receipt_date IS NOT NULL AND medicinal_product IS NOT NULL AND reaction_term IS NOT NULL
    QUALIFY rank <= 8
), overall AS (
    SELECT count(DISTINCT report_id) AS total_reports,
           count(DISTINCT report_id) FILTER (serious) AS serious_reports,
           count(DISTINCT report_id) FILTER (serious_death) AS death_reports,
           ((2000 * serious_reports + total_reports) // nullif(2 * total_reports, 0))::DOUBLE / 10 AS pct_serious
    FROM reports JOIN drugs USING (report_id)
)
SELECT *,
       (SELECT coalesce(list(struct_pack(slug, name, drug_class, total_reports, pct_serious, deaths, top_reaction)
                             ORDER BY ord), []) FROM cards) AS drug_summary,
       (SELECT coalesce(list(struct_pack(drug, count, pct) ORDER BY rank), []) FROM leading_drugs) AS top_drugs,
       (SELECT coalesce(list(struct_pack(reaction, count, pct) ORDER BY rank), []) FROM leading_terms) AS top_reactions,
       (SELECT coalesce(list(struct_pack(drug, reaction, date, serious, fatal, outcome) ORDER BY rank), [])
        FROM newest) AS recent_reports
FROM overall
