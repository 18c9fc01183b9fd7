-- uses: scenario_measures
SELECT * FROM scenario_measures WHERE statement = 'Bilan'
