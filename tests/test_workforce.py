"""Movements of employees between years and cities, from made-up pay lines."""

from quarry.plans import salaries, workforce
from tests.helpers import LINE_SCHEMA


def pay_line(name, title, pay, notes=""):
    return f'"{name}",{title},1,1,1,1,1,{pay},2016,{notes},city,FT'


EARLIER = [
    pay_line("Stay, Ann", "Clerk", 100.5),
    pay_line("Move, Bo", "Clerk", 50),
    pay_line("Gone, Cy", "Clerk", 70),
    pay_line("Two, Di", "Clerk", 1),
    pay_line("Two, Di", "Clerk", 1, "other record"),
    pay_line("Untitled, Ed", "", "Not Provided"),
    pay_line("", "Clerk", 5),
    pay_line("case, Flo", "Clerk", 8),
]
LATER = [
    pay_line("Stay, Ann", "Clerk", 90.25),
    pay_line("Move, Bo", "Chief", 80),
    pay_line("New, Gil", "Clerk", 60),
    pay_line("Two, Di", "Clerk", 1),
    pay_line("Untitled, Ed", "", 10),
    pay_line("Case, Flo", "Clerk", 8),
]
WANT = {
    ("Stay, Ann", "same_title", "Clerk", "Clerk", 100.5, 90.25, -10.25),
    ("Move, Bo", "new_title", "Clerk", "Chief", 50, 80, 30),
    ("Gone, Cy", "left", "Clerk", None, 70, None, None),
    ("New, Gil", "joined", None, "Clerk", None, 60, None),
    ("Two, Di", "ambiguous", None, None, None, None, None),
    ("Untitled, Ed", "same_title", None, None, None, 10, None),
    ("case, Flo", "left", "Clerk", None, 8, None, None),
    ("Case, Flo", "joined", None, "Clerk", None, 8, None),
}


def test_movements(spark):
    files = {"sj2016.csv": EARLIER, "sj2017.csv": LATER, "sf2017.csv": [pay_line("Else, Where", "Clerk", 3)]}
    lines = [(name, number, line) for name, body in files.items() for number, line in enumerate(["header", *body], 1)]
    again = [(name, number + 100, line) for name, number, line in lines if number > 1]
    for rows in (lines, lines + again):
        found = workforce.movements(salaries.parse_records(spark.createDataFrame(rows, LINE_SCHEMA)))
        assert found.columns == ["employeeName", "movement", "title_2016", "title_2017", "pay_2016", "pay_2017", "pay_change"]
        assert set(map(tuple, found.collect())) == WANT
        assert found.count() == len(WANT)


def test_people_on_two_payrolls(spark):
    files = {
        "sj2017.csv": [pay_line("Doe,  Jane", "Clerk", 10.5), pay_line("Doe,  Jane", "Clerk", 10.5), pay_line("DOE, JANE", "Chief", ""), pay_line("Only, Here", "Clerk", 1), pay_line(" , ", "Clerk", 1), pay_line("A, B, C", "Clerk", 2)],
        "sf2017.csv": [pay_line("jane doe ", "Nurse", 20), pay_line("Jané Doe", "Nurse", 20), pay_line("", "Nurse", 1), pay_line(" ", "Nurse", 1), pay_line("a,  b, c", "Nurse", "").replace(",FT", ",PT")],
        "sj2016.csv": [pay_line("Jané Doe", "Clerk", 5)],
    }
    lines = [(name, number, line) for name, body in files.items() for number, line in enumerate(["header", *body], 1)]
    found = workforce.two_payrolls(salaries.parse_records(spark.createDataFrame(lines, LINE_SCHEMA)))
    assert found.columns == ["name", "sj_records", "sf_records", "sj_pay", "sf_pay", "both_full_time"]
    assert set(map(tuple, found.collect())) == {("jane doe", 2, 1, 10.5, 20, True), ("a, b, c", 1, 1, 2, None, False)}
