"""The stored daily panel, and the history of app attributes over made-up deliveries."""

from __future__ import annotations

import datetime

import pytest
from playmetrics.plans.history import AppHistory
from playmetrics.schemas import APP_INFO
from playmetrics.sinks.tables import TableStore
from tests.helpers import bag


def _delivery(spark, apps: dict[int, tuple[str, int]]):
    rows = [(i, app, "game", name, "8-Nov-98", float(free)) for i, (app, (name, free)) in enumerate(apps.items())]
    return spark.createDataFrame(rows, APP_INFO)


def test_versions_reproduce_every_delivery(spark, scratch_dir):
    one, two, three = (datetime.date(2020, m, 1) for m in (6, 7, 8))
    given = {one: {1: ("A", 0), 2: ("B", 0), 3: ("C", 1)}, two: {1: ("A", 1), 3: ("C", 1), 4: ("D", 0)}, three: {1: ("A", 1), 2: ("B", 0), 3: ("C2", 1), 4: ("D", 0)}}
    history = AppHistory(spark, TableStore(spark, f"{scratch_dir}/history"))
    for day, apps in given.items():
        history.merge(day, _delivery(spark, apps))
    versions = bag(r[:1] + r[2:3] + r[4:] for r in map(tuple, history.read().collect()))
    assert versions == bag([(1, "A", 0, one, two), (1, "A", 1, two, None), (2, "B", 0, one, two), (2, "B", 0, three, None),
                            (3, "C", 1, one, three), (3, "C2", 1, three, None), (4, "D", 0, two, None)])
    for day, apps in given.items():
        assert {r.appid: (r.name, r.freetoplay) for r in history.at(day).collect()} == apps
    history.merge(three, _delivery(spark, given[three]))
    assert bag(r[:1] + r[2:3] + r[4:] for r in map(tuple, history.read().collect())) == versions
    with pytest.raises(ValueError):
        history.merge(two, _delivery(spark, given[two]))
