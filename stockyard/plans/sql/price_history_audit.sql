WITH history AS (
-- include plans/flat_price_history
),
earlier AS (
    SELECT a.product_ref, a.history_id,
           bool_or(b.end_date IS NULL OR b.end_date >= a.start_date) AS overlapping,
           (a.start_date - max(b.end_date) - 1)::INT AS gap_days
    FROM history a
    JOIN history b ON a.product_ref = b.product_ref
                  AND (b.start_date, b.history_id) < (a.start_date, a.history_id)
    GROUP BY a.product_ref, a.history_id, a.start_date
),
newest AS (
    FROM history
    QUALIFY row_number() OVER (PARTITION BY product_ref
        ORDER BY start_date DESC, history_id DESC) = 1
)
SELECT product_ref, history_id, 'overlap' AS finding, NULL::INT AS gap_days
FROM earlier
WHERE overlapping
UNION ALL
SELECT product_ref, history_id, 'gap', gap_days FROM earlier WHERE NOT overlapping AND gap_days > 0
UNION ALL
SELECT product_ref, history_id, 'not_current', NULL
FROM newest JOIN products USING (product_ref)
WHERE end_date IS NOT NULL OR sell_price <> current_sell_price
