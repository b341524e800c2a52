WITH summed (model_name, orders, finished, booked, cancelled, gbv, revenue) AS (
    SELECT
        'stg_orders', count(*), count_if(order_status = 'FINISHED'), count_if(order_status = 'BOOKED'),
        sum(is_cancelled), sum(gross_booking_value_eur), sum(realized_revenue_eur)
    FROM order_values
    UNION ALL
    SELECT
        'fct_orders', count(*), count_if(order_status = 'FINISHED'), count_if(order_status = 'BOOKED'),
        sum(is_cancelled), sum(gross_booking_value_eur), sum(realized_revenue_eur)
    FROM fct_orders
    UNION ALL
    SELECT
        'fct_trips', sum(total_orders), sum(finished_orders), sum(booked_orders),
        sum(cancelled_orders), sum(gross_booking_value_eur), sum(realized_revenue_eur)
    FROM fct_trips
    UNION ALL
    SELECT 'dim_customer', sum(lifetime_orders), NULL, NULL, NULL, sum(lifetime_gbv_eur),
        sum(lifetime_realized_revenue_eur)
    FROM dim_customer
    UNION ALL
    SELECT
        'growth_metrics_daily', sum(orders), sum(finished_orders), sum(booked_orders),
        sum(cancelled_orders), sum(gross_booking_value_eur), sum(realized_revenue_eur)
    FROM growth_metrics_daily
),
filled AS (
    SELECT
        model_name,
        coalesce(orders, 0)::BIGINT AS orders,
        if(model_name = 'dim_customer', NULL, coalesce(finished, 0))::BIGINT AS finished_orders,
        if(model_name = 'dim_customer', NULL, coalesce(booked, 0))::BIGINT AS booked_orders,
        if(model_name = 'dim_customer', NULL, coalesce(cancelled, 0))::BIGINT AS cancelled_orders,
        coalesce(gbv, 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
        coalesce(revenue, 0)::DECIMAL(28, 2) AS realized_revenue_eur
    FROM summed
)
SELECT
    filled.*,
    filled.orders - staged.orders AS orders_gap,
    (filled.gross_booking_value_eur - staged.gross_booking_value_eur)::DECIMAL(28, 2) AS gbv_gap_eur,
    (filled.realized_revenue_eur - staged.realized_revenue_eur)::DECIMAL(28, 2) AS revenue_gap_eur,
    orders_gap = 0 AND gbv_gap_eur = 0 AND revenue_gap_eur = 0 AS reconciled
FROM filled
JOIN filled AS staged ON staged.model_name = 'stg_orders'
