-- The 50 substitutions carried by most samples.
SELECT CAST(row_number() OVER (ORDER BY samples DESC, mutation) AS INTEGER) AS rank, mutation, gene, samples
FROM (@aa_substitution_counts@) a ORDER BY samples DESC, mutation LIMIT 50
