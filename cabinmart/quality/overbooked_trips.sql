SELECT * FROM fct_trips WHERE max_seats > 0 AND finished_orders + booked_orders > max_seats
