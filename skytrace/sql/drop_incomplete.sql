SELECT id, airline_iata, origin_airport_country_code, destination_airport_country_code, aircraft_manufacturer FROM enriched
