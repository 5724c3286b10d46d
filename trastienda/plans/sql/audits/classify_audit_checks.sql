SELECT * EXCLUDE (suite) FROM findings
