-- uses: usable_changes
SELECT * FROM usable_changes
