-- uses: result_lines runs
SELECT * FROM result_lines WHERE folder = (SELECT max(folder) FROM runs)
