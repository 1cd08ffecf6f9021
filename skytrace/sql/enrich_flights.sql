SELECT id, airline_iata, origin_airport_country_code, destination_airport_country_code, latitude, longitude,
  destination_airport_latitude, destination_airport_longitude, aircraft_manufacturer, aircraft_model, registration,
  struct_pack(scheduled := struct_pack(departure := sched_departure, arrival := sched_arrival)) AS time_details,
  origin_airport_iata, destination_airport_iata, origin_airport_country_name, destination_airport_country_name,
  origin_continent, destination_continent, estimated_flight_duration, aircraft_country FROM enriched
