-- uses: current_versions usable_changes
SELECT id, prod, descr, price, since::VARCHAR AS changed_at, change_id
FROM (
    SELECT id, prod, descr, price, op, valid_from AS since, NULL AS change_id FROM current_versions
    UNION ALL SELECT id, prod, descr, price, op, effective_at, change_id FROM usable_changes
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY since DESC, change_id DESC NULLS LAST) = 1 AND op <> 'D'
