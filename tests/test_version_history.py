"""Film versions against walking through each film's changes one by one."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cinedine.operators import changes, stats
from cinedine.sources.catalogue import Catalogue
from tests.oracle import data_dir


def _walk(rows):
    """film_id, version, seq, title, cost, valid_from, valid_to of every version."""
    films, found = defaultdict(dict), []
    for r in rows:
        films[r.film_id][r.seq] = r
    for film, by_seq in films.items():
        versions, now = [], None
        for seq in sorted(by_seq):
            r = by_seq[seq]
            now = r.changed_at if now is None else max(now, r.changed_at)
            if not versions and seq == min(by_seq) and r.op != "insert":
                versions.append([None, r.title_before, r.cost_before, None, None])
            if versions and versions[-1][4] is None:
                versions[-1][4] = now
            if r.op != "delete":
                versions.append([seq, r.title_after, r.cost_after, now, None])
        found += [(film, n, *v) for n, v in enumerate(versions, 1)]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_do_not_depend_on_ranges(spark, folder):
    feed = Catalogue(spark, data_dir(folder)).film_changes
    wanted = sorted(_walk(feed.collect()), key=repr)
    for width in (7, 1 << 20):
        assert sorted((tuple(r) for r in changes.film_version_history(feed, width).collect()), key=repr) == wanted


def test_ages_are_those_of_today_by_default(spark):
    people = Catalogue(spark, data_dir("sf0.001")).people
    today = spark.sql("SELECT current_date()").first()[0]
    assert stats.person_ages(people).exceptAll(stats.person_ages(people, today)).count() == 0
