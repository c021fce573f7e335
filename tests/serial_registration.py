"""A plain serial film registration over pandas frames, one request at a time."""

from __future__ import annotations

import pandas as pd


def _v(x):
    return None if x is None or (isinstance(x, float) and x != x) or x is pd.NaT else x


def serial_registration(requests, films, studios, genres, actors, roles,
                        as_of_year=2026, quota=50, budget=5_000_000, recent_years=2) -> pd.DataFrame:
    titles = {(t, int(y)) for t, y in zip(films["title"], films["release_year"]) if _v(t) is not None and _v(y) is not None}
    cost_of = {int(f): _v(c) for f, c in zip(films["film_id"], films["cost"])}
    studio_of = studios.groupby("studio_name")["studio_id"].min().to_dict()
    genre_of = genres.groupby("genre_name")["genre_id"].min().to_dict()
    next_film = int(films["film_id"].max()) + 1
    next_studio = int(studios["studio_id"].max()) + 1
    next_genre = int(genres["genre_id"].max()) + 1
    counts: dict = {}
    seen = set()
    for f in films.itertuples(index=False):
        if _v(f.studio_id) is None or _v(f.genre_id) is None or _v(f.release_year) is None:
            continue
        if f.release_year > as_of_year - recent_years and f.film_id not in seen:
            seen.add(f.film_id)
            key = (int(f.studio_id), int(f.genre_id))
            counts[key] = counts.get(key, 0) + 1
    actor_ids: dict = {}
    for a in actors.itertuples(index=False):
        if _v(a.actor_name) is not None and _v(a.birth_date) is not None:
            actor_ids.setdefault((a.actor_name, a.birth_date), []).append(int(a.actor_id))
    films_of_actor: dict = {}
    for r in roles.itertuples(index=False):
        films_of_actor.setdefault(int(r.actor_id), set()).add(int(r.film_id))
    out = []
    reqs = requests[requests["kind"] == "film"].drop_duplicates("seq").sort_values("seq")
    for r in reqs.itertuples(index=False):
        p = r.film if r.film is not None else dict.fromkeys(
            ("title", "cost", "release_year", "studio_name", "actor_name", "birth_date", "genre_name")
        )
        title, year = p["title"], _v(p["release_year"])
        sname, gname = p["studio_name"], p["genre_name"]
        sid, gid = studio_of.get(sname), genre_of.get(gname)
        recent = counts.get((sid, gid), 0) if sid is not None and gid is not None else counts.get((sname, gname), 0)
        key = (p["actor_name"], p["birth_date"])
        ids = actor_ids.get(key, []) if _v(p["birth_date"]) is not None else []
        their = set().union(*[films_of_actor.get(i, set()) for i in ids]) if ids else set()
        total = sum(cost_of[f] for f in their if f in cost_of and cost_of[f] is not None)
        if title is not None and year is not None and (title, int(year)) in titles:
            code = 4
        elif recent > quota:
            code = 3
        elif total < budget and ids:
            code = 0
        elif total < budget:
            code = -1
        else:
            code = 2
        film_id = None
        if code in (0, 2):
            if sid is None and sname is not None:
                sid = studio_of[sname] = next_studio
                next_studio += 1
            if gid is None and gname is not None:
                gid = genre_of[gname] = next_genre
                next_genre += 1
        if code == 0:
            film_id = next_film
            next_film += 1
            if title is not None and year is not None:
                titles.add((title, int(year)))
            if year is not None and year > as_of_year - recent_years:
                k = (sid, gid) if sid is not None and gid is not None else (sname, gname)
                counts[k] = counts.get(k, 0) + 1
            cost_of[film_id] = _v(p["cost"])
            films_of_actor.setdefault(min(ids), set()).add(film_id)
        out.append((r.seq, code, film_id))
    return pd.DataFrame(out, columns=["seq", "code", "film_id"])
