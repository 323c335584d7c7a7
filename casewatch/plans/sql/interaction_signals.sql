WITH listed AS (
    SELECT DISTINCT report_id, generic_name AS drug, reaction_term
    FROM reports JOIN drugs USING (report_id) JOIN reactions USING (report_id)
    WHERE drug_role IN ('1', '3') AND generic_name IS NOT NULL AND reaction_term IS NOT NULL
), singles AS (
    SELECT DISTINCT drug, reaction_term, count(*) OVER (PARTITION BY drug, reaction_term) AS with_term,
           count(DISTINCT report_id) OVER (PARTITION BY drug) AS total
    FROM listed
), pairs AS (
    SELECT DISTINCT a.drug AS drug_a, b.drug AS drug_b, reaction_term,
           count(*) OVER (PARTITION BY a.drug, b.drug, reaction_term) AS n,
           count(DISTINCT report_id) OVER (PARTITION BY a.drug, b.drug) AS pair_reports
    FROM listed a JOIN listed b USING (report_id, reaction_term)
    WHERE a.drug < b.drug
)
SELECT p.*,
       coalesce((a.with_term - n) / nullif(a.total - pair_reports, 0), 0) AS rate_a,
       coalesce((b.with_term - n) / nullif(b.total - pair_reports, 0), 0) AS rate_b,
       (n + 0.5) / (pair_reports * greatest(rate_a, rate_b) + 0.5) AS excess
FROM pairs p
JOIN singles a ON a.drug = drug_a AND a.reaction_term = p.reaction_term
JOIN singles b ON b.drug = drug_b AND b.reaction_term = p.reaction_term
WHERE n >= 3
