SELECT id AS flight_id, origin_continent, destination_continent FROM projected
