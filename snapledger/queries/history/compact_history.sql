WITH marked AS (
    SELECT *, (valid_from, prod, descr, price, op = 'D')
              IS DISTINCT FROM lag((valid_to, prod, descr, price, op = 'D'))
                  OVER (PARTITION BY id ORDER BY valid_from, version_id) AS starts_group
    FROM product_history WHERE valid_from < valid_to
), numbered AS (
    SELECT *, count(*) FILTER (starts_group) OVER (PARTITION BY id ORDER BY valid_from, version_id) AS group_no
    FROM marked
)
SELECT version_id, id, prod, descr, price, valid_from::VARCHAR AS valid_from,
       max(valid_to) OVER (PARTITION BY id, group_no)::VARCHAR AS valid_to, op,
       count(*) OVER (PARTITION BY id, group_no) AS n_versions
FROM numbered
QUALIFY starts_group
