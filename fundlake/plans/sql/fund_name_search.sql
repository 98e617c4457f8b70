-- Reference result of fund_name_search over the raw tables, for tests.
WITH t AS (
    SELECT amfi_code, scheme_name,
        list_distinct(flatten(list_transform(regexp_extract_all(lower(coalesce(scheme_name, '')), '[\pL\pN]+'),
            lambda w: list_transform(range(1, length(w) + 2), lambda i: substring('  ' || w || ' ', i, 3))))) AS a,
        list_distinct(flatten(list_transform(regexp_extract_all(lower('large cap fund direct growth'), '[\pL\pN]+'),
            lambda w: list_transform(range(1, length(w) + 2), lambda i: substring('  ' || w || ' ', i, 3))))) AS b
    FROM clean_fund_master
), s AS (
    SELECT amfi_code, scheme_name,
        CASE WHEN len(list_distinct(list_concat(a, b))) = 0 THEN 0.0
             ELSE len(list_intersect(a, b))::DOUBLE / len(list_distinct(list_concat(a, b)))::DOUBLE END AS similarity
    FROM t
)
SELECT amfi_code, scheme_name, similarity FROM s WHERE similarity >= 0.3
