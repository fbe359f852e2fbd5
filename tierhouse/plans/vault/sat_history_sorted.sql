SELECT row_number() OVER (ORDER BY customer_name NULLS FIRST, load_datetime, customer_hash_key NULLS FIRST,
                                   city NULLS FIRST) AS sort_position, *
FROM (SELECT sha256(customer_id::VARCHAR) AS customer_hash_key, customer_name, city, loaded_at AS load_datetime
      FROM {customer_records})
