-- uses: classified_actuals, combined_plans
SELECT * REPLACE (id::VARCHAR AS id) FROM classified_actuals
UNION ALL BY NAME
SELECT * FROM combined_plans WHERE statement IS NOT NULL
