SELECT Name, Code, ICAO FROM airlines
