-- Samples and runs carrying each amino-acid substitution.
SELECT * FROM (@aa_substitution_counts@) a
