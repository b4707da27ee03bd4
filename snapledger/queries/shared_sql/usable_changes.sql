SELECT DISTINCT * FROM product_changes
WHERE id IS NOT NULL AND effective_at IS NOT NULL AND op IN ('I', 'U', 'D')
