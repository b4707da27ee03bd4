-- uses: newest_run
SELECT folder AS run_name, line FROM newest_run
