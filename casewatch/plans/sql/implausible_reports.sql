WITH facts AS (
    SELECT *, coalesce(serious_death OR serious_hospitalization OR serious_lifethreat OR serious_disability
                       OR serious_congenital OR serious_other, false) AS has_reason
    FROM reports LEFT JOIN patients USING (report_id)
), findings AS (
    SELECT DISTINCT safety_report_id,
           unnest([if(receipt_date < receive_date, 'news_before_first_receipt', NULL),
                   if(serious AND NOT has_reason, 'serious_without_a_reason', NULL),
                   if(has_reason AND serious IS NOT TRUE, 'reason_but_not_serious', NULL),
                   if(length(outcome) > 0 AND serious_death IS NOT TRUE, 'death_date_but_no_death', NULL),
                   if(age_years < 0 OR age_years > 120, 'age_out_of_range', NULL),
                   if(weight_kg < 0.2 OR weight_kg > 400, 'weight_out_of_range', NULL),
                   if(age_years < 12 AND weight_kg > 20 + 8 * age_years, 'too_heavy_for_a_child', NULL)]) AS finding,
           receipt_date, reporter_country
    FROM facts
)
SELECT * FROM findings WHERE finding IS NOT NULL
