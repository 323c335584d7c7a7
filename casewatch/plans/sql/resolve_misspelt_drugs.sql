WITH alphabet AS (
    -- DuckDB's levenshtein counts bytes, so each character that occurs is first given a one-byte stand-in.
    SELECT string_agg(letter, '' ORDER BY letter) AS letters,
           array_to_string(list_transform(range(1, count(*) + 1), lambda code: chr(code::INT)), '') AS stand_ins
    FROM (SELECT DISTINCT unnest(regexp_extract_all(generic_name, '(?s).')) AS letter FROM drugs)
), names AS (
    SELECT generic_name, translate(generic_name, letters, stand_ins) AS spelled, count(*) AS drug_rows,
           count(manufacturer_name) > 0 AS known
    FROM drugs, alphabet
    WHERE generic_name IS NOT NULL
    GROUP BY generic_name, letters, stand_ins
)
SELECT u.generic_name, u.drug_rows, k.generic_name AS suggested_name, levenshtein(u.spelled, k.spelled)::INT AS distance
FROM (SELECT * FROM names WHERE NOT known AND length(generic_name) >= 6) u
LEFT JOIN (SELECT * FROM names WHERE known) k
  ON if(abs(length(u.spelled) - length(k.spelled)) <= 2, levenshtein(u.spelled, k.spelled) <= 2, false)
QUALIFY row_number() OVER (PARTITION BY u.generic_name ORDER BY distance, k.drug_rows DESC, k.generic_name) = 1
