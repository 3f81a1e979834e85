"""Reference SQL (DuckDB dialect) for the records that ``basketlake.plans.quarantine`` sets aside."""

from basketlake.plans.tables_sql import COUNTED_CTES

SET_ASIDE_RECORDS_SQL = f"""
WITH {COUNTED_CTES},
line AS (SELECT page, pos, unnest(products) AS l FROM cc),
found AS (
    SELECT 'users' AS feed, page, pos, id, 'missing_field' AS reason FROM cu WHERE id IS NULL
    UNION ALL SELECT 'users', page, pos, id, 'too_long' FROM cu
    WHERE length(firstName) > 255 OR length(lastName) > 255 OR length(gender) > 50 OR length(address.address) > 255
       OR length(address.city) > 255 OR length(address.postalCode) > 20
    UNION ALL SELECT 'products', page, pos, id, 'missing_field' FROM cp WHERE id IS NULL
    UNION ALL SELECT 'products', page, pos, id, 'too_long' FROM cp
    WHERE length(title) > 255 OR length(category) > 255 OR length(brand) > 255
    UNION ALL SELECT 'carts', page, pos, id, 'missing_field' FROM cc
    WHERE id IS NULL OR userId IS NULL OR total IS NULL OR products IS NULL OR (page, pos) IN (
        SELECT (page, pos) FROM line WHERE l.id IS NULL OR l.title IS NULL OR l.price IS NULL OR l.quantity IS NULL
                                        OR l.thumbnail IS NULL)
    UNION ALL SELECT 'carts', page, pos, id, 'too_long' FROM cc
    WHERE (page, pos) IN (SELECT (page, pos) FROM line WHERE length(l.title) > 255)
    UNION ALL SELECT 'carts', page, pos, id, 'bad_thumbnail' FROM cc
    WHERE (page, pos) IN (SELECT (page, pos) FROM line WHERE l.price > 50 AND (
        l.thumbnail IS NULL OR len(string_split(l.thumbnail, '/')) < 6 OR length(string_split(l.thumbnail, '/')[6]) > 255))
    UNION ALL SELECT 'carts', page, pos, id, 'repeated_product' FROM cc
    WHERE (page, pos) IN (SELECT (page, pos) FROM line WHERE l.id IS NOT NULL GROUP BY page, pos, l.id HAVING count(*) > 1)
    UNION ALL SELECT 'carts', page, pos, id, 'repeated_cart' FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS listing FROM cc) WHERE listing > 1)
SELECT feed, page, pos, id, reason FROM found"""
