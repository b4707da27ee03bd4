-- uses: usable_changes
SELECT id, change_id, prod, descr, price, effective_at
FROM usable_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_at DESC, change_id DESC) = 1 AND op <> 'D'
