SELECT * FROM (@nextclade_rows@) named
WHERE SAMPLE NOT IN ('NC_045512.2', 'NC_045512.2_v4') AND contains(SAMPLE, '_')
