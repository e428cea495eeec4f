"""Small hand-made inputs with known answers, shared by several tests.

All rows are invented for the tests.
"""

from __future__ import annotations

CATEGORY_LINES = [
    "CCAT 1 1", "CCAT 2 1", "CCAT 3 1", "ECAT 2 1", "ECAT 4 1", "GCAT 9 1", "ECAT 8 1",
]
VECTOR_LINES = [
    "1  10:0.5 11:0.2", "2  10:0.1 12:0.7", "3  11:0.9 13:0.4", "4  12:0.3",
    "5  10:0.6", "6  15:0.8", "7  15:0.1",
]
STEM_LINES = ["market 10 1.20", "trade 11 0.85", "bank 12 2.10", "unused 14 3.00", "rain 15 1.75"]
RELEVANCE_LINES = {
    "CCAT ; market ; 0.5", "CCAT ; trade ; 0.6666667", "CCAT ; bank ; 0.25",
    "ECAT ; market ; 0.2", "ECAT ; bank ; 0.6666667",
}

POSITIONS_CSV = """timestamp,station,mmsi,speedoverground,courseoverground,heading,status
2024-04-15 08:00:00,8006,111,10.0,90.0,100,0
2024-04-15 09:00:00,8006,111,20.0,350.0,10,0
2024-04-15 10:00:00,10003,111,30.0,360.5,511,0
2024-04-15 11:00:00,10003,111,,45.0,,5
2024-04-15 12:00:00,8006,222,4.0,360.0,360,5
2024-04-15 13:00:00,10003,222,6.0,720.5,0,15
2024-04-16 08:00:00,8006,333,8.0,10.0,20,0
2024-04-17 08:00:00,10003,333,9.0,30.0,20,15
bad,10001,444,1.0,n/a,5,1
"""
EXPECTED_QUESTIONS = {
    "Question1": ["[10001,null,1]", "[10003,2024-04-15,3]", "[8006,2024-04-15,3]",
                  "[8006,2024-04-16,1]", "[10003,2024-04-17,1]"],
    "Question2": ["[111,4]"],
    "Question3": ["[16.666666666666668]"],
    "Question4": ["[8006,90.0]", "[10003,73.33333333333333]", "[10001,null]"],
    "Question5": ["[0,4]", "[15,2]", "[5,2]"],
}


def line_table(spark, lines, file="input.txt"):
    """A line table (file, line_no, line) holding the given lines in order."""
    rows = [(file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def positions(spark, tmp_dir):
    """The example log written as a CSV file and read back with the log reader."""
    import os

    from keelson.sources.tables import read_position_csv
    path = os.path.join(tmp_dir, "positions.csv")
    with open(path, "w") as f:
        f.write(POSITIONS_CSV)
    return read_position_csv(spark, path), path
