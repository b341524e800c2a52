-- The size segment of every seat count that an aircraft has.
SELECT DISTINCT max_seats, aircraft_size_segment FROM dim_aircraft WHERE max_seats IS NOT NULL
