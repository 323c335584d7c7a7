WITH RECURSIVE taken AS (
    SELECT DISTINCT report_id, generic_name AS name
    FROM drugs JOIN reports USING (report_id) WHERE generic_name IS NOT NULL
), shares AS (
    SELECT *, (SELECT count(DISTINCT report_id) FROM taken) AS total, count(*) OVER (PARTITION BY name) AS own
    FROM taken
    QUALIFY own >= 5
), subsets AS (
    SELECT report_id, [name] AS generic_names, own / total AS chance, total FROM shares
    UNION ALL
    SELECT report_id, list_append(generic_names, name), chance * own / s.total, s.total
    FROM subsets JOIN shares s USING (report_id)
    WHERE name > generic_names[-1] AND len(generic_names) < 4
    QUALIFY count(*) OVER (PARTITION BY generic_names, name) >= greatest(5, s.total / 5000)
)
SELECT generic_names, len(generic_names)::INT AS drug_count, count(*) AS report_count,
       count(*) / min(total) / min(chance) AS lift
FROM subsets
WHERE len(generic_names) > 1
GROUP BY generic_names
