WITH matched AS (
    SELECT slug, generic_name, drug_id, report_id, unnest([generic_name, medicinal_product]) AS name
    FROM drugs
    JOIN reports USING (report_id)
    JOIN watchlist ON contains(lower(generic_name), lower(slug)) OR contains(lower(medicinal_product), lower(slug))
), in_words AS (
    SELECT *,
           ' ' || array_to_string(regexp_extract_all(lower(slug), '[\pL\p{Nd}]+'), ' ') || ' ' AS slug_words,
           ' ' || array_to_string(regexp_extract_all(lower(name), '[\pL\p{Nd}]+'), ' ') || ' ' AS name_words
    FROM matched
)
SELECT slug, generic_name, count(DISTINCT drug_id) AS drug_rows, count(DISTINCT report_id) AS report_count,
       drug_rows - count(DISTINCT drug_id) FILTER (contains(name_words, slug_words)) AS inside_word_rows
FROM in_words
GROUP BY slug, generic_name
