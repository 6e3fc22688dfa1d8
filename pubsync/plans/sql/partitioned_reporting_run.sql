-- uses: reporting_run
SELECT * FROM reporting_run
EXCEPT
SELECT * FROM submission_ledger
