WITH RECURSIVE suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL
), terms AS (
    SELECT DISTINCT report_id, reaction_term FROM reactions WHERE reaction_term IS NOT NULL
), patient AS (
    SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY patient_id) = 1
), profiles AS (
    SELECT report_id, safety_report_id, receive_date, reporter_country, sex, age_years,
           list_sort(list(DISTINCT generic_name)) AS names, list(DISTINCT reaction_term) AS listed
    FROM suspects JOIN terms USING (report_id) JOIN patient USING (report_id)
    GROUP BY ALL
), pairs AS (
    SELECT a.safety_report_id AS id_a, b.safety_report_id AS id_b,
           abs(a.receive_date - b.receive_date)::INT AS days_apart,
           len(list_intersect(a.listed, b.listed)) / len(list_distinct(a.listed || b.listed)) AS reaction_overlap
    FROM profiles a JOIN profiles b USING (reporter_country, sex, age_years, names)
    WHERE id_a < id_b AND days_apart <= 7 AND reaction_overlap >= 0.5
), links AS (
    SELECT id_a, id_b FROM pairs UNION SELECT id_b, id_a FROM pairs
), connected AS (
    SELECT id_a AS safety_report_id, id_a AS other FROM links
    UNION
    SELECT safety_report_id, id_b FROM connected JOIN links ON id_a = other
)
SELECT safety_report_id, min(other) AS cluster_id, count(*) AS cluster_size,
       row_number() OVER (PARTITION BY min(other) ORDER BY receipt_date DESC NULLS LAST, safety_report_id) = 1
           AS is_master
FROM connected JOIN reports USING (safety_report_id)
GROUP BY safety_report_id, receipt_date
