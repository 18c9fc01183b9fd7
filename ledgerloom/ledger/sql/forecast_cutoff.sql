-- uses: scenario_measures
SELECT *
FROM scenario_measures
WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
    AND NOT (version = 'Forecast' AND date < DATE '2025-07-01')
