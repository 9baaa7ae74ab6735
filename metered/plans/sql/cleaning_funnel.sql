SELECT (SELECT count(*) FROM r) AS raw_rows,
       (SELECT count(*) FROM early) AS after_value_rules,
       (SELECT count(*) FROM c) AS clean_rows,
       (SELECT count(*) FROM r) - (SELECT count(*) FROM c) AS removed_rows
