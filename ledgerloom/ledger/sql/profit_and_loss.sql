-- uses: scenario_measures
SELECT * FROM scenario_measures WHERE statement = 'Compte de résultats'
