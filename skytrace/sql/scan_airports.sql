SELECT latitude, longitude, altitude, name, icao, iata, country FROM airports
