SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice,
       count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS n_rows
FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_partkey NULLS LAST, l_suppkey NULLS LAST, l_quantity NULLS LAST, l_extendedprice NULLS LAST) = 1
