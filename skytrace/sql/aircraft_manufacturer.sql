SELECT id AS flight_id, aircraft_model, aircraft_manufacturer FROM projected
