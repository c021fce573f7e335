"""Streaming jobs: the change feed and the request queue read as streams.

Every job is ``job(spark, base, out=None, max_files_per_trigger=None)``: it
streams a table of the catalogue folder ``base`` until everything available is
processed, keeps its per-batch tables and its query checkpoint under ``out``
(a fresh folder under the shared checkpoint folder when not given), and
returns the current result read back as a table.  Calling it again with the
same ``out`` resumes from the checkpoint and only processes new files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinedine.operators import changes, guards, updates
from cinedine.operators.common import dealt_by
from cinedine.operators.workflows import checkout as co
from cinedine.operators.workflows import registration as rg
from cinedine.sources.catalogue import Catalogue
from cinedine.sources.snapshots import cut_lineage, scratch_dir, write_snapshot
from cinedine.streaming.runtime import (
    batch_folder,
    earlier_batches,
    path_exists,
    read_batches,
    run_available,
    stream_table,
    use_rocksdb_state,
    write_batch,
)

REQUEST_KINDS = ("film", "checkout", "screening", "drink")


def _prepare(spark: SparkSession, out: str | None, name: str) -> str:
    use_rocksdb_state(spark)
    return out or scratch_dir(spark, name)


def _ck(out: str) -> str:
    return os.path.join(out, "_checkpoint")


def audit_cost_changes_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the cost audit log current from the change feed.

    Each micro-batch appends its new update rows (replays dropped by state)
    to the log table; ``log_id`` numbers the whole log in seq order when it
    is read, so a late, smaller seq still lands in its place.
    """
    out = _prepare(spark, out, "audit-stream")
    entries = os.path.join(out, "cost_log")
    feed = stream_table(spark, base, "film_changes", max_files_per_trigger)
    updates_only = feed.where(F.col("op") == "update").dropDuplicates(["seq"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(changes.cost_log_entries(batch), entries, batch_id)

    run_available(updates_only.writeStream.foreachBatch(sink), _ck(out), "audit_cost_changes_stream")
    return read_cost_log(spark, out)


def read_cost_log(spark: SparkSession, out: str) -> DataFrame:
    """The cost log kept by :func:`audit_cost_changes_stream`, numbered in seq order."""
    rows = read_batches(spark, os.path.join(out, "cost_log"))
    return changes.number_log(rows.drop("batch_id").dropDuplicates(["seq"]))


def film_changes_upsert_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep films current by upserting the change feed.

    Each micro-batch stores, per film, its change with the largest seq; the
    films table is the stored films merged with the largest-seq change per
    film over all batches, so an older seq never overwrites a newer one.
    """
    out = _prepare(spark, out, "upsert-stream")
    latest_root = os.path.join(out, "latest_changes")
    feed = stream_table(spark, base, "film_changes", max_files_per_trigger).dropDuplicates(["seq"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("film_id").agg(
            F.max_by(F.struct("seq", "op", "title_after", "cost_after"), "seq").alias("c")
        ).select("film_id", "c.*")
        write_batch(latest, latest_root, batch_id)

    run_available(feed.writeStream.foreachBatch(sink), _ck(out), "film_changes_upsert_stream")
    return read_upserted_films(spark, base, out)


def read_upserted_films(spark: SparkSession, base: str, out: str) -> DataFrame:
    stored = read_batches(spark, os.path.join(out, "latest_changes"))
    films = Catalogue(spark, base).films
    if stored is None:
        return films
    return changes.apply_film_changes(films, stored.drop("batch_id"))


def refresh_popularity_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Re-score the films touched by screening requests as they stream in."""
    out = _prepare(spark, out, "popularity-stream")
    scores_root = os.path.join(out, "scores")
    cat = Catalogue(spark, base)
    reqs = (
        stream_table(spark, base, "requests", max_files_per_trigger)
        .where(F.col("kind") == "screening")
        .dropDuplicates(["seq"])
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(updates.refresh_popularity(batch, cat.screenings, cat.films), scores_root, batch_id)

    run_available(reqs.writeStream.foreachBatch(sink), _ck(out), "refresh_popularity_stream")
    return read_batches(spark, scores_root).drop("batch_id").dropDuplicates(["film_id"])


def read_scored_films(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The films table with the popularity that :func:`refresh_popularity_stream` has found so far."""
    films = Catalogue(spark, base).films
    scores = read_batches(spark, os.path.join(out, "scores"))
    if scores is None:
        return films
    latest = scores.groupBy("film_id").agg(F.max_by("popularity", "batch_id").alias("score"))
    scored = films.join(latest, "film_id", "left").withColumn("popularity", F.coalesce("score", "popularity"))
    return scored.select(*films.columns)


def screenings_per_day_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct screenings and films per day while screenings stream in.

    Each micro-batch stores the screenings it sees first and its per-day
    increments, which add up to the per-day counts.  It is compared only with
    the stored screenings between its own first and last day.
    """
    out = _prepare(spark, out, "per-day-stream")
    shown_root = os.path.join(out, "day_screenings")
    counts_root = os.path.join(out, "day_counts")
    rows = stream_table(spark, base, "screenings", max_files_per_trigger)
    pair = ["screening_date", "film_id"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("screening_date").isNotNull())
        shown = dealt_by(dated, *pair).select(*pair, "screening_id").distinct()
        seen = earlier_batches(spark, shown_root, batch_id)
        if seen is not None:
            first, last = dated.agg(F.min("screening_date"), F.max("screening_date")).first()
            seen = seen.where(F.col("screening_date").between(F.lit(first), F.lit(last)))
            shown = shown.join(seen, [*pair, "screening_id"], "left_anti")
        write_batch(shown, shown_root, batch_id)
        fresh = spark.read.parquet(batch_folder(shown_root, batch_id))
        films = dealt_by(fresh, *pair).groupBy(*pair).agg(F.count("screening_id").alias("n")).withColumn("film", F.lit(1))
        if seen is not None:
            known = seen.select(*pair).distinct().withColumn("known", F.lit(True))
            films = films.join(known, pair, "left").withColumn("film", F.when(F.col("known").isNull(), 1))
        increments = films.groupBy("screening_date").agg(F.sum("n").alias("screenings"), F.count("film").alias("films"))
        write_batch(increments, counts_root, batch_id)

    run_available(rows.writeStream.foreachBatch(sink), _ck(out), "screenings_per_day_stream")
    return read_screenings_per_day(spark, out)


def read_screenings_per_day(spark: SparkSession, out: str) -> DataFrame:
    """The per-day table as :func:`screenings_per_day_stream` has it after its last micro-batch."""
    counts = read_batches(spark, os.path.join(out, "day_counts"))
    return counts.groupBy("screening_date").agg(
        F.coalesce(F.sum("screenings"), F.lit(0)).cast("long").alias("screenings"),
        F.coalesce(F.sum("films"), F.lit(0)).cast("long").alias("films"),
    )


def _received(spark: SparkSession, out: str) -> str:
    return os.path.join(out, "received")


def guard_screening_deletes_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply the delete guard to screening delete requests as they stream in.

    A micro-batch whose seqs all follow the ones already decided is decided on
    its own, continuing from the ids already asked for and the candidates
    already counted per day.  A micro-batch holding a late, smaller seq
    re-decides everything received so far and becomes the new base, so batch
    boundaries never change a decision.
    """
    out = _prepare(spark, out, "delete-guard-stream")
    received = _received(spark, out)
    roots = {name: os.path.join(out, name) for name in ("decisions", "meta", "day_candidates")}
    cat = Catalogue(spark, base)
    reqs = (
        stream_table(spark, base, "requests", max_files_per_trigger)
        .where((F.col("kind") == "screening") & (F.col("screening.op") == "delete"))
        .dropDuplicates(["seq"])
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, received, batch_id)
        meta = read_batches(spark, roots["meta"])
        previous = None
        if meta is not None:
            previous = meta.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
        batch_min = batch.agg(F.min("seq")).first()[0]
        incremental = previous is not None and (batch_min is None or batch_min > (previous["max_seq"] or -(1 << 62)))
        if incremental:
            current = read_batches(spark, roots["decisions"]).where(
                (F.col("batch_id") >= previous["base_batch"]) & (F.col("batch_id") < batch_id)
            )
            before = spark.read.parquet(os.path.join(roots["day_candidates"], f"batch_id={previous['batch_id']}"))
            judged = guards.delete_judgement(
                batch, cat.screenings, earlier_ids=current, earlier_candidates=before
            )
            base_batch = previous["base_batch"]
        else:
            so_far = read_batches(spark, received).drop("batch_id")
            judged = guards.delete_judgement(so_far, cat.screenings)
            before = None
            base_batch = batch_id
        judged = cut_lineage(judged)
        write_batch(judged.select("seq", "screening_id", "status", "reason"), roots["decisions"], batch_id)
        fresh = judged.where("candidate").groupBy("day").agg(F.count(F.lit(1)).alias("candidates"))
        if before is not None:
            fresh = (
                before.unionByName(fresh)
                .groupBy("day")
                .agg(F.sum("candidates").alias("candidates"))
            )
        write_batch(fresh, roots["day_candidates"], batch_id)
        summary = judged.agg(F.max("seq").alias("max_seq"))
        if incremental:
            summary = summary.select(
                F.greatest(F.col("max_seq"), F.lit(previous["max_seq"]).cast("long")).alias("max_seq")
            )
        write_batch(summary.withColumn("base_batch", F.lit(base_batch).cast("long")), roots["meta"], batch_id)

    run_available(reqs.writeStream.foreachBatch(sink), _ck(out), "guard_screening_deletes_stream")
    return read_delete_decisions(spark, out)


def read_delete_decisions(spark: SparkSession, out: str) -> DataFrame:
    """The current delete decisions kept by :func:`guard_screening_deletes_stream`."""
    meta = spark.read.parquet(os.path.join(out, "meta"))
    last = meta.orderBy(F.desc("batch_id")).first()
    decisions = spark.read.parquet(os.path.join(out, "decisions"))
    return decisions.where(F.col("batch_id") >= last["base_batch"]).drop("batch_id")


def read_screenings_left(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The screenings without those whose deletion :func:`guard_screening_deletes_stream` has accepted."""
    accepted = read_delete_decisions(spark, out).where(F.col("status") == "accepted")
    return Catalogue(spark, base).screenings.join(accepted.select("screening_id"), "screening_id", "left_anti").select(
        "screening_id", "film_id", "screening_date"
    )


def checkout_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decide checkout requests as they stream in, carrying stock between batches.

    A micro-batch whose seqs all follow the ones already decided is decided on
    its own, against the stock, persons and invoice numbers left by earlier
    batches.  A micro-batch holding a late, smaller seq re-decides everything
    received so far and becomes the new base.  Each batch records its mode in
    a small metadata table, so a replayed batch makes the same choice and
    rewrites the same folders; no basket is ever invoiced twice.

    ``invoices`` and ``invoice_lines`` hold the current invoices only.
    :func:`read_checkout_stock` and :func:`read_baskets_left` give the stock and
    the baskets as they now are.
    """
    out = _prepare(spark, out, "checkout-stream")
    received = _received(spark, out)
    roots = {name: os.path.join(out, name) for name in ("decisions", "meta", "stock", "invoices", "invoice_lines")}
    cat = Catalogue(spark, base)
    reqs = (
        stream_table(spark, base, "requests", max_files_per_trigger)
        .where(F.col("kind") == "checkout")
        .dropDuplicates(["seq"])
    )
    start_stock = co.food_stock(cat.menu_entries)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, received, batch_id)
        meta = read_batches(spark, roots["meta"])
        previous = None
        if meta is not None:
            previous = meta.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
        batch_min = batch.agg(F.min("seq")).first()[0]
        incremental = previous is not None and (batch_min is None or batch_min > (previous["max_seq"] or -(1 << 62)))
        if incremental:
            current = read_batches(spark, roots["decisions"])
            current = current.where(
                (F.col("batch_id") >= previous["base_batch"]) & (F.col("batch_id") < batch_id)
            ).drop("batch_id")
            stock = spark.read.parquet(os.path.join(roots["stock"], f"batch_id={previous['batch_id']}"))
            decisions = co.checkout_decisions(
                batch, cat.people, cat.baskets, cat.restaurants, cat.menu_entries,
                earlier=current, stock=stock, invoice_start=(previous["max_invoice"] or 0) + 1,
            )
            base_batch = previous["base_batch"]
        else:
            so_far = read_batches(spark, received).drop("batch_id")
            decisions = co.checkout_decisions(so_far, cat.people, cat.baskets, cat.restaurants, cat.menu_entries)
            stock = start_stock
            base_batch = batch_id
            if previous is not None:  # what earlier batches invoiced is decided again
                replaced = meta.where(F.col("batch_id").between(previous["base_batch"], batch_id - 1))
                for row in replaced.select("batch_id").collect():
                    for name in ("invoices", "invoice_lines"):
                        rows = spark.read.parquet(batch_folder(roots[name], row["batch_id"]))
                        write_batch(spark.createDataFrame([], rows.schema), roots[name], row["batch_id"])
        decisions = cut_lineage(decisions)
        write_batch(decisions, roots["decisions"], batch_id)
        write_batch(co.take_stock(stock, decisions, cat.baskets), roots["stock"], batch_id)
        write_batch(co.invoices(decisions), roots["invoices"], batch_id)
        write_batch(co.invoice_lines(decisions, cat.baskets), roots["invoice_lines"], batch_id)
        summary = decisions.agg(F.max("seq").alias("max_seq"), F.max("invoice_id").alias("max_invoice"))
        if incremental:
            summary = summary.select(
                F.greatest(F.col("max_seq"), F.lit(previous["max_seq"]).cast("long")).alias("max_seq"),
                F.coalesce(F.col("max_invoice"), F.lit(previous["max_invoice"]).cast("long")).alias("max_invoice"),
            )
        write_batch(summary.withColumn("base_batch", F.lit(base_batch).cast("long")), roots["meta"], batch_id)

    run_available(reqs.writeStream.foreachBatch(sink), _ck(out), "checkout_stream")
    return read_checkout_decisions(spark, out)


def _last_batch(spark: SparkSession, out: str) -> Row:
    return spark.read.parquet(os.path.join(out, "meta")).orderBy(F.desc("batch_id")).first()


def _current_decisions(spark: SparkSession, out: str) -> DataFrame:
    decisions = spark.read.parquet(os.path.join(out, "decisions"))
    return decisions.where(F.col("batch_id") >= _last_batch(spark, out)["base_batch"]).drop("batch_id")


def read_checkout_decisions(spark: SparkSession, out: str) -> DataFrame:
    """The current checkout answers kept by :func:`checkout_stream`."""
    return co.checkout_answers(_current_decisions(spark, out))


def read_checkout_stock(spark: SparkSession, out: str) -> DataFrame:
    """The stock that :func:`checkout_stream` has left: menu_id, food_id, stock."""
    return spark.read.parquet(batch_folder(os.path.join(out, "stock"), _last_batch(spark, out)["batch_id"]))


def read_baskets_left(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The baskets that :func:`checkout_stream` has not invoiced."""
    return co.baskets_left(_current_decisions(spark, out), Catalogue(spark, base).baskets)


def register_films_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decide film registrations as they stream in, each batch seeing the films
    admitted by earlier batches.

    Micro-batch ``n`` judges its requests against catalogue version ``n - 1``
    and writes version ``n``; inside one micro-batch the batch rules apply.
    """
    out = _prepare(spark, out, "registration-stream")
    decisions_root = os.path.join(out, "decisions")
    cat = Catalogue(spark, base)
    reqs = (
        stream_table(spark, base, "requests", max_files_per_trigger)
        .where(F.col("kind") == "film")
        .dropDuplicates(["seq"])
    )

    def version(n: int) -> str:
        return os.path.join(out, "catalogue", f"v{n}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        previous = version(batch_id - 1)
        if batch_id > 0 and path_exists(spark, previous):
            current = Catalogue(spark, previous)
        else:
            current = cat
        decisions = cut_lineage(
            rg.registration_decisions(
                batch, current.films, current.studios, current.genres, cat.actors, current.roles, "2026-12-31"
            )
        )
        write_batch(rg.registration_codes(decisions), decisions_root, batch_id)
        outputs = rg.registration_outputs(decisions, current.films, current.studios, current.genres, current.roles)
        for name, df in outputs.items():
            write_snapshot(df, os.path.join(version(batch_id), f"{name}.parquet"))

    run_available(reqs.writeStream.foreachBatch(sink), _ck(out), "register_films_stream")
    return read_batches(spark, decisions_root).drop("batch_id")


def request_queue_dedupe_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """De-duplicate the request queue and route each request to its kind's table.

    Lateness (a request time earlier than the latest time of a smaller seq)
    is flagged over the whole queue when it is read, so it does not depend on
    micro-batch boundaries.
    """
    out = _prepare(spark, out, "queue-stream")
    queue = stream_table(spark, base, "requests", max_files_per_trigger).dropDuplicates(["seq"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for kind in REQUEST_KINDS:
            write_batch(batch.where(F.col("kind") == kind), os.path.join(out, kind), batch_id)
        others = batch.where(~F.col("kind").isin(*REQUEST_KINDS))
        write_batch(others, os.path.join(out, "other"), batch_id)
        batch.unpersist()

    run_available(queue.writeStream.foreachBatch(sink), _ck(out), "request_queue_dedupe_stream")
    parts = [
        read_batches(spark, os.path.join(out, k)) for k in (*REQUEST_KINDS, "other")
    ]
    routed = reduce(DataFrame.unionByName, [p.select("seq", "kind", "requested_at") for p in parts if p is not None])
    return changes.flag_late(routed, "requested_at").select("seq", "kind", "requested_at", "late")


def changes_per_hour_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count distinct changes per hour of change time and operation.

    Replays are dropped by state and the hourly counts are kept in state
    without a watermark, so late rows are counted in their own hour; the
    window table is rewritten after each micro-batch.
    """
    out = _prepare(spark, out, "hourly-stream")
    windows_path = os.path.join(out, "windows")
    feed = stream_table(spark, base, "film_changes", max_files_per_trigger).dropDuplicates(["seq"])
    hourly = feed.groupBy(F.window("changed_at", "1 hour"), "op").agg(F.count(F.lit(1)).alias("changes"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(
            batch.select(F.col("window.start").alias("window_start"), "op", F.col("changes").cast("long")),
            windows_path,
        )

    run_available(
        hourly.writeStream.outputMode("complete").foreachBatch(sink), _ck(out), "changes_per_hour_stream"
    )
    return spark.read.parquet(windows_path)
