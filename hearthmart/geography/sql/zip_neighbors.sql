SELECT DISTINCT a.zip, b.zip AS neighbor FROM tract_zip a JOIN tract_zip b USING (tract) WHERE a.zip != b.zip
