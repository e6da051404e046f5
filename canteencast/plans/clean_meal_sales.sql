-- One row per (site_id, date): _corr.csv rows win, then non-null values.
WITH parsed AS (
    SELECT site_id, sold_menus, file_name,
           regexp_replace(sale_date, '^\s+|\s+$', '', 'g') AS d
    FROM meal_sales
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                   THEN try_strptime(d, '%d.%m.%Y')::DATE END AS date
    FROM parsed
), ranked AS (
    SELECT site_id, date, sold_menus,
           row_number() OVER (PARTITION BY site_id, date
                              ORDER BY ends_with(file_name, '_corr.csv') DESC,
                                       sold_menus IS NOT NULL DESC, sold_menus DESC) AS r
    FROM dated WHERE date IS NOT NULL
)
SELECT site_id, date, sold_menus AS meals_sold FROM ranked WHERE r = 1
