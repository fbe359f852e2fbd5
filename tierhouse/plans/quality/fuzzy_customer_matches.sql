-- Compares all pairs in a city. One edit at most remains if the common start and end cover all but one code point.
WITH customers AS (
    SELECT customer_id, upper(trim(customer_name, ' ')) AS name, upper(trim(city, ' ')) AS city
    FROM {silver_dim_customers} WHERE length(name) >= 5 AND trim(city, ' ') <> ''
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.name AS x, b.name AS y,
           greatest(length(a.name), length(b.name)) AS n
    FROM customers a JOIN customers b ON a.city = b.city AND a.customer_id < b.customer_id
    WHERE abs(length(a.name) - length(b.name)) <= 1
      AND (left(a.name, 2) = left(b.name, 2) OR right(a.name, 2) = right(b.name, 2))
)
SELECT customer_id_a, customer_id_b, (x <> y)::INTEGER AS name_distance FROM pairs
WHERE list_bool_or([left(x, i) = left(y, i) AND right(x, n - i - 1) = right(y, n - i - 1) FOR i IN range(n)])
