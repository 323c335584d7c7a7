WITH RECURSIVE matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
), leading_comeds AS (
    SELECT slug,
           row_number() OVER (PARTITION BY slug ORDER BY count(DISTINCT report_id) DESC, generic_name)::INT AS rank,
           generic_name AS co_drug, count(DISTINCT report_id) AS co_occurrences
    FROM matched m JOIN drugs d USING (report_id)
    WHERE m.drug_role = '1' AND d.drug_role = '2' AND generic_name IS NOT NULL
    GROUP BY slug, generic_name
    QUALIFY rank <= 12
), suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL
), concomitant AS (
    SELECT DISTINCT report_id, generic_name AS co_drug FROM drugs WHERE drug_role = '2' AND generic_name IS NOT NULL
), edges AS (
    SELECT generic_name AS suspect_drug, co_drug, count(*) AS co_occurrences, count(*) FILTER (serious) AS serious_count
    FROM suspects JOIN concomitant USING (report_id)
    GROUP BY ALL
), links AS (
    SELECT * FROM edges
    QUALIFY row_number() OVER (PARTITION BY suspect_drug ORDER BY co_occurrences DESC, co_drug) <= 12
), reached(slug, generic_name, hops) USING KEY (slug, generic_name) AS (
    SELECT slug, co_drug, 1 FROM leading_comeds
    UNION ALL
    SELECT DISTINCT r.slug, l.co_drug, r.hops + 1
    FROM reached r JOIN links l ON l.suspect_drug = r.generic_name
    ANTI JOIN recurring.reached seen ON seen.slug = r.slug AND seen.generic_name = l.co_drug
)
SELECT * FROM reached
