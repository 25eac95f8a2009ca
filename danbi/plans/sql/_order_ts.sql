CASE
    WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(order_date), '%Y-%m-%d')
    WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(trim(order_date), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(trim(order_date), '\d{4}/\d{2}/\d{2}') THEN try_strptime(trim(order_date), '%Y/%m/%d')
    WHEN regexp_full_match(trim(order_date), '\d{4}\.\d{2}\.\d{2}') THEN try_strptime(trim(order_date), '%Y.%m.%d')
    WHEN regexp_full_match(trim(order_date), '\d{8}') THEN try_strptime(trim(order_date), '%Y%m%d')
END
