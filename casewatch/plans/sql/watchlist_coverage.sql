WITH watched AS (
    SELECT slug,
           nullif(lower(regexp_replace(regexp_extract(label, '\(([^()]*)', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
               AS generic_term
    FROM watchlist
), names AS (
    SELECT report_id, lower(unnest([generic_name, medicinal_product])) AS name FROM drugs JOIN reports USING (report_id)
)
SELECT slug, generic_term,
       count(DISTINCT report_id) FILTER (contains(name, lower(slug))) AS found_reports,
       count(DISTINCT report_id) - found_reports AS missed_reports,
       found_reports / nullif(count(DISTINCT report_id), 0) AS coverage
FROM watched LEFT JOIN names ON contains(name, lower(slug)) OR contains(name, generic_term)
GROUP BY slug, generic_term
