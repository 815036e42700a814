-- Opens a WITH list. `cells` has one row per well-formed raw row and declared column, with the
-- typed value as canonical text; `judged` has one row per raw row, with its values as a map.
WITH RECURSIVE declared AS (
-- include quality/declared_columns
),
raw AS (
    SELECT DISTINCT incoming_rows.*,
           coalesce(len(column_names) = len(column_values)
                    AND list_unique(column_names) = len(column_names)
                    AND list_has_all(known, column_names), false) AS well_formed
    FROM incoming_rows
    LEFT JOIN (SELECT table_name, list(column_name) AS known
        FROM declared GROUP BY ALL) USING (table_name)
),
literals AS (
    SELECT row_id, declared.*, NOT list_contains(column_names, column_name) AS omitted,
           column_values[list_position(column_names, column_name)] AS x,
           CASE column_name WHEN 'status' THEN 'Pendente'
                            WHEN 'creation_date' THEN received_at::DATE::VARCHAR END
                                AS default_value
    FROM raw JOIN declared USING (table_name)
    WHERE well_formed
),
cells AS MATERIALIZED (
    SELECT *,
           if(x SIMILAR TO '-?[0-9]+', x, NULL) AS whole,
           if(x SIMILAR TO '-?[0-9]+(\.[0-9]+)?', x, NULL) AS number,
           CASE WHEN omitted THEN default_value
                WHEN kind = 'bigint' THEN try_cast(whole AS BIGINT)::VARCHAR
                WHEN kind = 'int' THEN try_cast(whole AS INT)::VARCHAR
                WHEN kind = 'decimal(10,2)'
                    THEN try_cast(try_cast(number AS DECIMAL(38, 2)) AS DECIMAL(10, 2))::VARCHAR
                WHEN kind = 'decimal(5,2)'
                    THEN try_cast(try_cast(number AS DECIMAL(38, 2)) AS DECIMAL(5, 2))::VARCHAR
                WHEN kind = 'decimal(9,6)'
                    THEN try_cast(try_cast(number AS DECIMAL(38, 6)) AS DECIMAL(9, 6))::VARCHAR
                WHEN kind = 'date' AND x SIMILAR TO '\d{4}-\d\d-\d\d' AND x >= '0001'
                    THEN try_cast(x AS DATE)::VARCHAR
                WHEN kind = 'time' AND x SIMILAR TO '\d\d:[0-5]\d(:[0-5]\d)?' AND x < '24'
                    THEN try_cast(x AS TIME)::VARCHAR
                WHEN kind = 'timestamp' AND x SIMILAR TO '\d{4}-\d\d-\d\d \d\d:[0-5]\d(:[0-5]\d)?'
                    AND x >= '0001' AND x[12:] < '24' THEN try_cast(x AS TIMESTAMP)::VARCHAR
                WHEN length(rtrim(x, ' ')) <= max_length THEN left(x, max_length)
           END AS typed_value
    FROM literals
),
broken_rules AS (
    SELECT row_id, table_name, column_name AS rule, x AS raw_value
    FROM cells
    QUALIFY CASE
        WHEN table_name || '.' || column_name
            IN ('carriers.cost_per_hour', 'stock_definitions.min_stock', 'stock.quantity')
            THEN try_cast(typed_value AS DOUBLE) < 0
        WHEN column_name IN ('capacity_volume', 'monthly_salary', 'quantity')
            THEN try_cast(typed_value AS DOUBLE) <= 0
        WHEN column_name = 'status'
            THEN lower(rtrim(typed_value, ' ')) NOT IN ('pendente', 'processada', 'cancelada')
        WHEN column_name = 'end_date'
            THEN typed_value < max(if(column_name = 'start_date', typed_value, NULL))
                OVER (PARTITION BY row_id)
    END
),
judged AS MATERIALIZED (
    SELECT row_id, batch_id, received_at, table_name, typed,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN misfit THEN 'type' WHEN lacking
               THEN 'not_null'
                WHEN row_id IN (SELECT row_id FROM broken_rules) THEN 'rule' END AS fault
    FROM raw
    LEFT JOIN (
        SELECT row_id, map_from_entries(list((column_name, typed_value))) AS typed,
               bool_or(x IS NOT NULL AND typed_value IS NULL) AS misfit,
               bool_or(required AND typed_value IS NULL) AS lacking
        FROM cells
        GROUP BY row_id
    ) USING (row_id)
)
