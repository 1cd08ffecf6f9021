SELECT id AS flight_id, registration, aircraft_country FROM projected
