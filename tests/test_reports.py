"""The seven reports on a twelve-flight golden table. All rows are made up for the tests."""

from pyspark.sql import Row

from skytrace import schemas
from skytrace.operators import reports


def _enriched(spark):
    def f(i, airline, model, reg_country, o, oc, d, dc, ocont, dcont, dep, arr, ocode="XX", dcode="YY"):
        man = model.split(" ")[0] if model is not None else None
        return (
            i, airline, ocode, dcode, 0.0, 0.0, 0.0, 0.0, man, model, "REG",
            Row(scheduled=Row(departure=dep, arrival=arr)), o, d, oc, dc, ocont, dcont,
            None if dep is None or arr is None else arr - dep, reg_country,
        )

    rows = [
        f("f01", "AF", "Airbus A320", "France", "CDG", "France", "FRA", "Germany", "Europe", "Europe", 1000, 4600),
        f("f02", "AF", "Airbus A320", "France", "CDG", "France", "FRA", "Germany", "Europe", "Europe", 1000, 8200),
        f("f03", "LH", "Airbus A321", "Germany", "FRA", "Germany", "CDG", "France", "Europe", "Europe", 5000, 4000),
        f("f04", "LH", "Boeing 747-8", "Germany", "FRA", "Germany", "CDG", "France", "Europe", "Europe", 1000, 1000),
        f("f05", "AF", "Boeing 777-300", "France", "CDG", "France", "RUN", "Réunion", "Europe", "Africa", 1000, 40600),
        f("f06", "ZZ", "Boeing 787-9", "France", "CDG", "France", "SYD", "Australia", "Europe", "Australia", 1000, 73000),
        f("f07", "N/A", "N/A", "Hong Kong", "HKG", "Hong Kong", "PEK", "China", "Asia", "Asia", None, 9000),
        f("f08", "AF", "Embraer E190", "France", "CDG", "France", "XXX", "Atlantis", "Europe", None, 1000, 2000),
        f("f09", "LH", "Cessna", None, "TNM", "Antarctica", "TNM", "Antarctica", None, None, 1000, 1600),
    ]
    return spark.createDataFrame(rows, schemas.ENRICHED)


def _dirs(spark):
    airlines = spark.createDataFrame([("Alpha", "AF", None), ("Lima", "LH", None), ("Lima Cargo", "LH", None)], schemas.AIRLINES)
    airports = spark.createDataFrame(
        [(None, None, None, n, None, c, None) for c, n in
         [("CDG", "Paris"), ("FRA", "Frankfurt"), ("HKG", "Hong Kong"), ("RUN", "Saint-Denis"), ("SYD", "Sydney")]],
        schemas.AIRPORTS,
    )
    return airlines, airports


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_most_active_airline_repeats_shared_codes_and_drops_unknown(spark):
    airlines, _ = _dirs(spark)
    assert _rows(reports.most_active_airline(_enriched(spark), airlines)) == [("Alpha", 4), ("Lima", 3), ("Lima Cargo", 3)]


def test_top_regional_airline_lets_sentinel_win_and_breaks_ties_by_code(spark):
    assert _rows(reports.top_regional_airline_per_continent(_enriched(spark))) == [("Asia", "N/A", 1), ("Europe", "AF", 2)]


def test_longest_ongoing_flight_keeps_unknown_airline(spark):
    airlines, _ = _dirs(spark)
    assert _rows(reports.longest_ongoing_flight(_enriched(spark), airlines)) == [("f06", 72000, None, "France", "Australia")]


def test_average_duration_ignores_non_positive_and_keeps_null_mean(spark):
    got = dict(_rows(reports.average_flight_duration_per_continent(_enriched(spark))))
    assert got == {"Asia": None, "Europe": 5400.0}


def test_manufacturer_ranking_is_whole_and_ordered(spark):
    assert _rows(reports.most_active_aircraft_manufacturer(_enriched(spark))) == [
        ("Airbus", 3), ("Boeing", 3), ("Cessna", 1), ("Embraer", 1)
    ]


def test_top3_models_cut_ties_at_rank_three(spark):
    got = sorted(_rows(reports.top3_aircrafts_per_country(_enriched(spark))))
    assert got == [
        ("France", "Airbus A320", 2, 1), ("France", "Boeing 777-300", 1, 2), ("France", "Boeing 787-9", 1, 3),
        ("Germany", "Airbus A321", 1, 1), ("Germany", "Boeing 747-8", 1, 2), ("Hong Kong", "N/A", 1, 1),
    ]


def test_airport_balance_drops_arrival_only_unless_asked(spark):
    _, airports = _dirs(spark)
    e = _enriched(spark)
    assert _rows(reports.airport_with_max_diff_departure_arrival(e, airports)) == [
        ("Paris", 5, 2, 3), ("Hong Kong", 1, 0, 1), ("Frankfurt", 2, 2, 0)
    ]
    assert _rows(reports.airport_balance_with_arrival_only(e, airports)) == [
        ("Paris", 5, 2, 3), ("Hong Kong", 1, 0, 1), ("Saint-Denis", 0, 1, 1), ("Sydney", 0, 1, 1), ("Frankfurt", 2, 2, 0)
    ]


def test_reports_by_snapshot_equal_reports_per_snapshot(spark):
    from pyspark.sql import functions as F

    e = _enriched(spark)
    two = e.withColumn("snapshot_ts", F.lit("2026-03-02 00:00:00").cast("timestamp")).unionByName(
        e.where(F.col("id") <= "f04").withColumn("snapshot_ts", F.lit("2026-03-02 00:30:00").cast("timestamp"))
    )
    airlines, _ = _dirs(spark)
    by = reports.most_active_airline(two, airlines, by=("snapshot_ts",)).collect()
    first = [(r.Name, r.number_of_flights) for r in by if r.snapshot_ts.minute == 0]
    assert first == _rows(reports.most_active_airline(e, airlines))


def test_empty_input_gives_empty_reports(spark):
    airlines, airports = _dirs(spark)
    empty = _enriched(spark).limit(0)
    for name, df in reports.seven_reports(empty, airlines, airports).items():
        assert df.count() == 0, name


def test_ranking_previews_keep_the_head(spark):
    airlines, airports = _dirs(spark)
    e = _enriched(spark)
    assert _rows(reports.most_active_airline(e, airlines, limit=2)) == [("Alpha", 4), ("Lima", 3)]
    assert _rows(reports.most_active_aircraft_manufacturer(e, limit=1)) == [("Airbus", 3)]
    assert _rows(reports.airport_with_max_diff_departure_arrival(e, airports, limit=1)) == [("Paris", 5, 2, 3)]
