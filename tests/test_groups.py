"""Groups of connected ids and of matching rows."""

import datetime as dt
import random

from tablemirror.operators.groups import connected_groups, matching_groups


def test_connected_groups_equal_a_plain_search(spark):
    rnd = random.Random(5)
    chain = [f"c{i:03}" for i in range(60)]
    rnd.shuffle(chain)
    links = [*zip(chain, chain[1:]), ("x", "x"), ("s0", "s1"), ("s1", "s0")]
    links += [(f"r{rnd.randrange(80)}", f"r{rnd.randrange(80)}") for _ in range(60)]
    first = {i: i for link in links for i in link}
    for _ in first:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    found = connected_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert {tuple(r) for r in found} == {(i, f) for i, f in first.items() if i != f} and len(found) == len({r.a for r in found})
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_matching_groups(spark):
    day = dt.date(2010, 5, 1)
    rows = [                                        # people made up for the test
        ("p5", "Roy", "Ann", day, None),
        ("p4", "ROY ", " ann", None, "1"),          # agrees with p3 alone
        ("p3", "roy", "Ann", day, " 1"),            # connects p4 and p5
        ("p2", "Roy", "Anne", day, "1"),            # another first name
        ("p1", None, "Ann", day, "1"), ("p0", None, "Ann", day, "1"),
        ("q1", "Lee", "Bo", None, " "), ("q2", "Lee", "Bo", None, " "), ("q3", "Lee", "Bo", None, None),
    ]
    df = spark.createDataFrame(rows, "id string, last string, first string, born date, phone string")
    found = {tuple(r) for r in matching_groups(df, "id", ["last", "first"], ["born", "phone"]).collect()}
    assert found == {("p3", "p3", 3), ("p4", "p3", 3), ("p5", "p3", 3)}
