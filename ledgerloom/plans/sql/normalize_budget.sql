-- uses: combined_plans
SELECT * FROM combined_plans WHERE version = 'Budget'
