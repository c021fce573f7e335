"""Properties: closed forms equal literal computations; results ignore partitioning."""

from __future__ import annotations

from cinedine.operators import reports
from cinedine.sources.catalogue import Catalogue
from tests.oracle import data_dir


def test_pairwise_average_equals_the_literal_pairing(spark):
    cat = Catalogue(spark, data_dir("sf0.001"))
    roles = {(r.actor_id, r.film_id) for r in cat.roles.collect()}
    costs = {r.film_id: r.cost for r in cat.films.collect()}
    roles = {(a, f) for a, f in roles if f in costs}
    got = {r.actor_id: r.pairwise for r in reports.actor_other_film_averages(cat.roles, cat.films).collect()}
    for actor in {a for a, _ in roles}:
        pairs = [costs[g] for a, f in roles if a == actor for g in costs if g != f and costs[g] is not None]
        want = (sum(pairs) // len(pairs)) if pairs else None
        assert got[actor] == want
