SELECT id AS flight_id, sched_departure, sched_arrival, estimated_flight_duration FROM projected
