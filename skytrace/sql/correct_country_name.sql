SELECT id AS flight_id, origin_airport_country_name, destination_airport_country_name FROM projected
