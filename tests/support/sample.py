"""Sample dataset small enough to verify by hand. All names and addresses are synthetic."""

from tests.support.tables import at

ZOE = ("Zoe", "zoe@example.com")
BOB = ("Bob", "bob@example.com")
CY = ("Cy", "cy@example.com")

TABLES = {
    "venue": [(1, "Hall", 100, 10), (2, "Cellar", 50, 2)],
    "act": [
        (1, "Alpha", "rock", 4, 200),
        (2, "Beta", "pop", 2, 100),
        (3, "Gamma", "jazz", 1, 0),
        (4, "O'Delta", "folk", 3, 500),
    ],
    "gig": [
        (1, 1, "Spring", at("2018-05-01 19:00"), "GoingAhead"),
        (2, 1, "Summer", at("2019-06-01 19:00"), "GoingAhead"),
        (3, 2, "Sold out", at("2018-07-01 20:00"), "GoingAhead"),
        (4, 2, "Same instant", at("2019-06-01 19:00"), "GoingAhead"),
        (5, 1, "Called off", at("2019-08-01 20:00"), "Cancelled"),
        (6, 1, "No sales", at("2020-01-10 20:00"), "GoingAhead"),
    ],
    "act_gig": [
        (3, 1, 10, at("2018-05-01 19:00"), 10),
        (2, 1, 40, at("2018-05-01 19:15"), 45),
        (1, 1, 100, at("2018-05-01 20:20"), 120),
        (1, 2, 110, at("2019-06-01 19:00"), 60),
        (2, 3, 0, at("2018-07-01 20:00"), 30),
        (2, 4, 10, at("2019-06-01 19:00"), 30),
        (4, 5, 300, at("2019-08-01 20:00"), 60),
        (3, 6, 20, at("2020-01-10 20:00"), 30),
    ],
    "gig_ticket": [
        (1, "A", 30),
        (1, "C", 10),
        (2, "A", 40),
        (3, "A", 50),
        (4, "A", 20),
        (5, "A", 25),
        (6, "C", 5),
    ],
    "ticket": [
        (1, 1, "A", 30, *ZOE),
        (2, 1, "C", 10, *ZOE),
        (3, 1, "A", 30, *BOB),
        (4, 1, "A", 30, *CY),
        (5, 2, "A", 40, *ZOE),
        (6, 2, "A", 40, *BOB),
        (7, 3, "A", 50, *CY),
        (8, 3, "A", 50, *CY),
        (9, 4, "A", 20, *BOB),
        (10, 5, "A", 0, *ZOE),
    ],
}
