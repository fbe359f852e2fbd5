WITH checked AS (
    SELECT *, start_date IS NULL OR coalesce(end_date <= start_date, false) AS is_bad
    FROM legacy_customer_history WHERE customer_id IS NOT NULL
), neighbours AS (
    SELECT customer_id, coalesce(end_date, 'infinity') AS ends,
           lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST) AS next_starts
    FROM checked WHERE NOT is_bad
), faults AS (
    SELECT customer_id, 'null_key' AS fault FROM legacy_customer_history WHERE customer_id IS NULL
    UNION ALL SELECT customer_id, 'no_current' FROM checked GROUP BY 1 HAVING count(*) FILTER (is_current) = 0
    UNION ALL (SELECT customer_id, 'many_current' FROM checked WHERE is_current
               QUALIFY count(*) OVER (PARTITION BY customer_id) > 1)
    UNION ALL SELECT customer_id, 'wrong_flag' FROM checked WHERE is_current IS DISTINCT FROM (end_date IS NULL)
    UNION ALL SELECT customer_id, 'bad_interval' FROM checked WHERE is_bad
    UNION ALL SELECT customer_id, if(ends < next_starts, 'gap', 'overlap') FROM neighbours WHERE ends <> next_starts
)
SELECT customer_id, fault, count(*) AS fault_count FROM faults GROUP BY ALL
