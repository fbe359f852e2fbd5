WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id, upper(trim(customer_name, ' ')) AS name, upper(trim(city, ' ')) AS city
    FROM {customer_records} WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM identities a JOIN identities b USING (name, city) WHERE name <> '' AND city <> ''
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM identities
    UNION SELECT customer_id, there FROM reached JOIN links ON here = other
)
SELECT customer_id, min(other) AS master_customer_id, count(*) AS group_size FROM reached GROUP BY ALL
