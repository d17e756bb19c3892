"""A seven-row master invented for the tests: agency names, cities and
figures are made up. It has a padded header, a trailing empty unnamed
column, ties, totals rows and malformed cells."""

COLUMNS = ["ntd_id", " agency ", "hq_city", "hq_state", "organization_type", "status", "mode_group", "mode",
           "tos", "service_area_sq_miles", "service_area_population", "avg_trip_length_fy", "fares_fy",
           "operating_expenses_fy", "avg_cost_per_trip_fy", "avg_fares_per_trip_fy", "passenger_miles_fy",
           "upt_2021_12", "upt_2022_01", "unnamed_19"]

ROWS = [
    ["1", "Alder Coach", " oakton ", "wa", "City", "Inactive", "Bus", "MB", "DO", "2,134", "50,000", "4.5",
     "$1,000.00", "$4,000.00", "$8.00", "$2.00", "2,500", "1,100", "1,200", ""],
    ["1", "Zenith Metro", "Oakton", "WA", "Authority", "Active", "Rail", "LR", "PT", "2134", "50000", "1.005",
     "$500.50", "$0.00", "$1.00", "$3.25", "0", "300", "", ""],
    ["1", "Zenith Water", "OAKTON", "WA", "Authority", "active", "Ferry", "FB", "TX", "2134.0", "50000", "",
     "", "$90.00", "", "$0.50", "45", "0", "7", ""],
    ["2", "Birch Lines", "", "", "Tribe", "", "Bus", "DR", "TN", "1.2.3", "unknown", "2", "($20.00)",
     "$80.00", "$4.00", "$1.00", "1,000.5", "12.5", "-4", ""],
    ["2", "Birch Express", "Elm", "OR", "City", "Inactive", "Bike", "BK", "DO", ".5", "5.", "3", "-$30.00",
     "$60.00", "$2.00", "$2.00", "10", "", "", ""],
    ["3", "Cedar Vans", "Elm", "OR", "", "Active", "Other", "VP", "XX", ".5", "5.", "", "", "", "", "", "",
     "5", "6", ""],
    ["", "Totals", "", "", "County", "", "", "", "", "", "", "", "$9.00", "", "", "", "", "1,417", "1,209", ""],
]


def golden_frame(spark, rows=ROWS, columns=COLUMNS):
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(rows, schema)
