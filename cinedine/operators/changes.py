"""Change-feed operators for the films table.

The feed delivers one row per change with a delivery ``seq``; replayed rows are
exact copies of a seq.  Order is always by ``seq``; ``changed_at`` is kept as
data (it may run backwards) and only used to flag late rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedine.functions.expressions import cost_action
from cinedine.functions.ordering import DEFAULT_RANGE_WIDTH, assign_consecutive_ids, max_before, running_total
from cinedine.operators.common import unique_seq

LOG_COLUMNS = ["log_id", "seq", "film_id", "title", "changed_at", "action", "old_cost", "new_cost"]


def cost_log_entries(feed: DataFrame, changed_only: bool = False) -> DataFrame:
    """Labelled audit rows, one per distinct update seq, not yet numbered.

    With ``changed_only`` an update whose cost is unchanged (two nulls count as
    equal) is skipped.
    """
    updates = unique_seq(feed.where(F.col("op") == "update"))
    if changed_only:
        updates = updates.where(~F.col("cost_before").eqNullSafe(F.col("cost_after")))
    return updates.select(
        "seq",
        "film_id",
        F.col("title_before").alias("title"),
        "changed_at",
        cost_action(F.col("cost_before"), F.col("cost_after")).alias("action"),
        F.col("cost_before").alias("old_cost"),
        F.col("cost_after").alias("new_cost"),
    )


def number_log(entries: DataFrame, start: int | DataFrame = 1) -> DataFrame:
    """Give audit rows consecutive ``log_id`` values in seq order."""
    return assign_consecutive_ids(entries, ["seq"], "log_id", start).select(*LOG_COLUMNS)


def audit_cost_changes(feed: DataFrame, changed_only: bool = False) -> DataFrame:
    """The cost audit log of a feed: one labelled, numbered row per film update."""
    return number_log(cost_log_entries(feed, changed_only))


def last_delete_seq(feed: DataFrame) -> DataFrame:
    """Per deleted film: the largest seq of its deletes."""
    return (
        feed.where(F.col("op") == "delete")
        .groupBy("film_id")
        .agg(F.max("seq").alias("deleted_at_seq"))
    )


def detach_deleted_films(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Null the film id of log rows whose film is deleted by a later change.

    Log rows are never removed, so the history of a deleted film survives.
    """
    deletes = last_delete_seq(feed)
    return (
        log.join(deletes, "film_id", "left")
        .withColumn(
            "film_id",
            F.when(F.col("deleted_at_seq") > F.col("seq"), F.lit(None).cast("long")).otherwise(
                F.col("film_id")
            ),
        )
        .select(*LOG_COLUMNS)
    )


def films_without_deleted(films: DataFrame, feed: DataFrame) -> DataFrame:
    """The films snapshot without every film that has a delete in the feed."""
    return films.join(last_delete_seq(feed).select("film_id"), "film_id", "left_anti")


def latest_changes(feed: DataFrame) -> DataFrame:
    """Per film: the change with the largest seq (its op and after-image).

    ``max_by`` is an aggregate, so a film with many changes is reduced on the
    map side before the shuffle.
    """
    return feed.groupBy("film_id").agg(
        F.max_by(F.struct("op", "title_after", "cost_after"), "seq").alias("last")
    ).select("film_id", "last.op", "last.title_after", "last.cost_after")


def apply_film_changes(films: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the feed into films: latest image per film wins; deletes remove.

    Idempotent: the result depends only on the set of distinct seqs, so
    applying the same feed twice gives the same table.
    """
    latest = latest_changes(feed)
    merged = films.withColumn("__stored", F.lit(True)).join(latest, "film_id", "full")
    changed = F.col("op").isNotNull()
    return merged.where(F.coalesce(F.col("op"), F.lit("none")) != "delete").select(
        "film_id",
        F.when(changed, F.col("title_after")).otherwise(F.col("title")).alias("title"),
        F.when(changed, F.col("cost_after")).otherwise(F.col("cost")).alias("cost"),
        "release_year",
        "studio_id",
        "genre_id",
        F.when(F.col("__stored"), F.col("popularity")).otherwise(F.lit(0)).cast("int").alias("popularity"),
    )


def film_version_history(feed: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Which title and cost every film had from when to when.

    Inserts and updates open a version.  A film whose first change is no insert
    had a version before it, of unknown start.  A change takes effect at the
    latest ``changed_at`` so far, so a late row never turns time back.

    A film's changes are ordered in ranges of ``seq``, so a film with most of the
    feed keeps many tasks busy.
    """
    film = ["film_id"]
    opens = F.col("op") != "delete"
    changed = unique_seq(feed)
    first = changed.groupBy("film_id").agg(F.min(F.struct("seq", "op")).alias("first"))
    rows = max_before(changed, "seq", "changed_at", "latest", width, film)
    rows = rows.withColumns({"start": F.greatest("latest", "changed_at"), "opens": opens.cast("long"), "back": -F.col("seq")})
    rows = running_total(rows, film, ["seq"], "opens", "opened", width=width)
    # read backwards, the latest change before this one is the next
    rows = max_before(rows.withColumn("this", F.struct("back", "start")), "back", "this", "next", width, film)
    rows = rows.join(first, "film_id").withColumns(
        {"end": F.col("next.start"), "had_before": F.col("first.op") != "insert", "is_first": F.col("seq") == F.col("first.seq")}
    )

    def version(number: Column, seq: Column, image: str, start: Column, end: Column) -> Column:
        return F.struct(
            number.cast("int").alias("version"), seq.cast("long").alias("seq"), F.col(f"title_{image}").alias("title"),
            F.col(f"cost_{image}").alias("cost"), start.cast("timestamp_ntz").alias("valid_from"), end.alias("valid_to"),
        )

    before = F.when(
        F.col("is_first") & F.col("had_before"), version(F.lit(1), F.lit(None), "before", F.lit(None), F.col("start"))
    )
    number = F.col("opened") + F.col("had_before").cast("int")
    own = F.when(opens, version(number, F.col("seq"), "after", F.col("start"), F.col("end")))
    return rows.select("film_id", F.explode(F.array_compact(F.array(before, own))).alias("v")).select("film_id", "v.*")


def flag_late(feed: DataFrame, time_column: str = "changed_at") -> DataFrame:
    """One row per distinct seq with ``late`` and ``lag_seconds``.

    A row is late when its time is earlier than the latest time among rows
    with a smaller seq; the lag is that difference in whole seconds.
    """
    rows = max_before(unique_seq(feed), "seq", time_column, "__latest_before")
    late = F.coalesce(F.col(time_column) < F.col("__latest_before"), F.lit(False))
    return rows.withColumn("late", late).withColumn(
        "lag_seconds",
        F.when(late, F.timestamp_diff("SECOND", F.col(time_column), F.col("__latest_before"))),
    ).drop("__latest_before")


def dedupe_film_changes(feed: DataFrame) -> DataFrame:
    """The feed with replays removed and late rows flagged."""
    return flag_late(feed).select(
        "seq", "op", "changed_at", "film_id", "title_before", "title_after",
        "cost_before", "cost_after", "late",
    )


def cost_change_summary(feed: DataFrame) -> DataFrame:
    """Per film with updates: update count, increases, decreases and net change."""
    updates = unique_seq(feed.where(F.col("op") == "update"))
    per_film = updates.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("cost_before") > F.col("cost_after")).alias("decreases"),
        F.min_by(F.struct("cost_before"), "seq").alias("first"),
        F.max_by(F.struct("cost_after"), "seq").alias("last"),
    )
    return per_film.select(
        "film_id",
        F.col("updates").cast("long"),
        (F.col("updates") - F.col("decreases")).cast("long").alias("increases"),
        F.col("decreases").cast("long"),
        F.col("first.cost_before").alias("first_cost"),
        F.col("last.cost_after").alias("last_cost"),
        (F.col("last.cost_after") - F.col("first.cost_before")).alias("net_change"),
    )


def late_changes_per_day(feed: DataFrame) -> DataFrame:
    """Per calendar day of change time: changes, late ones and the largest lag."""
    flagged = flag_late(feed)
    return flagged.groupBy(F.to_date("changed_at").alias("change_date")).agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.count_if("late").cast("long").alias("late"),
        F.max("lag_seconds").cast("long").alias("max_lag_seconds"),
    )

