WITH suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL
), terms AS (
    SELECT DISTINCT report_id, reaction_term FROM reactions WHERE reaction_term IS NOT NULL
), concomitant AS (
    SELECT DISTINCT report_id, generic_name AS co_drug FROM drugs WHERE drug_role = '2' AND generic_name IS NOT NULL
), reaction_lists AS (
    SELECT generic_name, list(struct_pack(name, n) ORDER BY n DESC, name)[:15] AS reactions
    FROM (SELECT generic_name, reaction_term AS name, count(*) AS n
          FROM suspects JOIN terms USING (report_id) GROUP BY ALL)
    GROUP BY generic_name
), comed_lists AS (
    SELECT generic_name, list(struct_pack(name, n) ORDER BY n DESC, name)[:12] AS comeds
    FROM (SELECT generic_name, co_drug AS name, count(*) AS n
          FROM suspects JOIN concomitant USING (report_id) GROUP BY ALL)
    GROUP BY generic_name
), figures AS (
    SELECT generic_name, count(*) AS report_count, count(*) FILTER (serious) AS serious_count,
           count(*) FILTER (serious_death) AS death_count
    FROM suspects
    GROUP BY ALL
)
SELECT figures.*, coalesce(reactions, []) AS reactions, coalesce(comeds, []) AS comeds
FROM figures LEFT JOIN reaction_lists USING (generic_name) LEFT JOIN comed_lists USING (generic_name)
