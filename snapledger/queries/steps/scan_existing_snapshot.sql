-- uses: result_lines
SELECT payload AS line FROM result_lines JOIN run_folders USING (folder)
WHERE len(fields) >= 4 AND regexp_full_match(folder, '[0-9]{4}(_[0-9]{2}){5}')
