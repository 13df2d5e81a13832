-- uses: infection_charts
SELECT * EXCLUDE (disease) FROM infection_charts WHERE disease = 'parvo'
