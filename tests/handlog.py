"""A small hand-worked click log, written as the four input tables.

The sessions are made up for the tests. A and B are train sessions, C is a
test session; one city and one platform. Expected feature values were worked
out by hand from the feature definitions.
"""

from __future__ import annotations

import os

from slaterank.sources.tables import (
    EVENT_LOG_SCHEMA,
    ITEM_METADATA_SCHEMA,
    SUBMISSION_SCHEMA,
)

CITY = "Town, Land"
SLATE = ("1|2|3", "100|200|300")


def _row(session, step, ts, action, ref, slate=(None, None), user="u1"):
    return (user, session, ts, step, action, ref, "US", CITY, "desktop", None, slate[0], slate[1])


TRAIN = [
    _row("A", 1, 0, "search for destination", "Town"),
    _row("A", 2, 10, "interaction item image", "2"),
    _row("A", 3, 30, "clickout item", "2", SLATE),
    _row("A", 4, 60, "interaction item info", "3"),
    _row("A", 5, 100, "clickout item", "3", SLATE),
    _row("B", 1, 1000, "clickout item", "1", SLATE, "u2"),
    _row("B", 2, 1020, "clickout item", "2", SLATE, "u2"),
    _row("B", 3, 1025, "interaction item image", "3", user="u2"),
    _row("B", 4, 1050, "clickout item", "1", ("3|1|2", "300|200|200"), "u2"),
]
TEST = [_row("C", 1, 2000, "clickout item", None, ("2|3", "200|200"), "u3")]
ITEMS = [(1, "3 Star|Good Rating"), (2, "Satisfactory Rating|Very Good Rating"), (3, None)]
TEMPLATE = [("u3", "C", 2000, 1), ("u9", "Z", 5, 1)]


def write(spark, folder: str) -> str:
    for name, rows, schema in (
        ("train_log", TRAIN, EVENT_LOG_SCHEMA),
        ("test_log", TEST, EVENT_LOG_SCHEMA),
        ("item_metadata", ITEMS, ITEM_METADATA_SCHEMA),
        ("submission_template", TEMPLATE, SUBMISSION_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
