-- uses: infection_summaries
SELECT * EXCLUDE (disease) FROM infection_summaries WHERE disease = 'diarrhea'
