"""The marketplace as one store that several jobs continue together.

A store is a shared folder of the caller's:

```
goods/ filtered_goods/ queries/ recommendations/   topics, one sub-folder per run
intake/      submitted files as judged; the refused ones are the quarantine
rejects/     goods records that moderation refuses, with their reason
catalog/     the forwarded documents as JSON lines
snapshot/    the catalog as typed rows, which search reads
terms/       all-time number of requests per term
blocked/     the list of blocked categories in force
runs/        one row per finished run, naming the version of each table in force
```

A run writes its outputs under its own number and its row last. Repeated after an
interruption it finishes the outputs that are missing; repeated after its end it
adds nothing. Each run works on what is new and on the last run's tables; nothing
is read, judged or parsed twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.time import utc_week_start
from marketflow.operators import catalog as C
from marketflow.operators import files as FILES
from marketflow.operators import popularity as POP
from marketflow.operators import products as P
from marketflow.operators import search as S
from marketflow.operators.common import join_small_or_salted
from marketflow.plans.catalog import SNAPSHOT_COLUMNS
from marketflow.session import small_files, work_folder
from marketflow.sources import fs, runs
from marketflow.sources import topics as TOP
from marketflow.sources.tables import read_table

# What a run takes over from the one before: the tables in force and running totals.
STATE = {"number": 0, "week_start": None, "catalog_lines": 0, "recommendation": "", "next_offset": 0, "rejects": None,
         "catalog": None, "snapshot": None, "terms": None, "blocked": None}
WEEKLY_COLUMNS = ["week_start", "files", "published", "forwarded", "catalog_lines", "requests", "answered",
                  "recommendation"]
RUN_SCHEMA = ("number bigint, kind string, week_start date, files bigint, published bigint, forwarded bigint, "
              "catalog_lines bigint, requests bigint, answered bigint, recommendation string, next_offset bigint, "
              "rejects string, catalog string, snapshot string, terms string, blocked string")
CHANGE_SCHEMA = "offset bigint, product_id string, category string, action string"


class _Run:
    """One run of a store: the state it starts from and the folders it writes."""

    def __init__(self, spark: SparkSession, folder: str, kind: str, label: str,
                 kafka_options: dict[str, str] | None = None) -> None:
        self.spark, self.folder, self.kind, self.kafka_options = spark, folder.rstrip("/"), kind, kafka_options
        last = runs.last_run(spark, folder)
        self.state: dict[str, Any] = {key: last[key] if last else first for key, first in STATE.items()}
        self.state["number"] += 1
        self.name = f"{self.state['number']:09d}-{kind}"
        begun = runs.begin_run(spark, folder, self.state["number"], f"{kind} {label}")
        if begun != f"{kind} {label}":
            raise RuntimeError(f"Run {begun!r} in {folder} was interrupted: repeat it first")

    def write(self, table: str, rows: Callable[[], DataFrame], fmt: str = "parquet") -> str:
        """Write the run's part of ``table`` unless an earlier attempt did."""
        path = f"{self.folder}/{table}/batch={self.name}"
        if not fs.exists(self.spark, f"{path}/_SUCCESS"):
            fs.write_whole(rows(), path, fmt)
        return path

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.state[table])

    def append(self, topic: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """Append records to the store's topic and, if a broker is given, to the broker's (again, if the run is repeated)."""
        records = self.spark.read.schema(TOP.ENVELOPE).parquet(self.write(topic, rows))
        if self.kafka_options:
            TOP.write_topic(records, kafka_options=self.kafka_options)
        return records

    def finish(self, **values: Any) -> None:
        runs.record_run(self.spark, self.folder, RUN_SCHEMA, {**self.state, "kind": self.kind, **values})


def _categories(blocked: DataFrame) -> DataFrame:
    return blocked.select("category").where(F.col("category").isNotNull()).distinct()


def _forwarded(allowed: DataFrame) -> DataFrame:
    return TOP.to_envelope(allowed.orderBy("offset"), "filtered_goods", value="document", offset="offset",
                           timestamp="timestamp")


def _lines(filtered: DataFrame) -> DataFrame:
    return filtered.select(F.col("offset").alias("line_no"), "timestamp", F.col("value").cast("string").alias("line"))


def _snapshot_rows(filtered: DataFrame) -> DataFrame:
    """Forwarded records as catalog lines with their typed fields."""
    return C.parse_catalog(_lines(filtered)).select(*SNAPSHOT_COLUMNS, "timestamp")


def _moderate(run: _Run, goods: DataFrame) -> dict[str, Any]:
    """Judge new goods records and add them to ``filtered_goods``, rejects, catalog and snapshot."""
    state = run.state
    judged = P.classify_goods(goods, run.read("blocked")).checkpoint()
    filtered = run.append("filtered_goods", lambda: _forwarded(judged.where(F.col("outcome") == P.ALLOWED)))
    # New rows join the versions in force; only a changed list of blocked categories starts others.
    rejects, catalog = (state[table] or f"{run.folder}/{table}/version={run.name}" for table in ("rejects", "catalog"))
    run.write(rejects.removeprefix(f"{run.folder}/"), lambda: judged.where(F.col("outcome") != P.ALLOWED).select(
        "offset", F.col("outcome").alias("reason"), "timestamp", "value", "product_id", "category"))
    snapshot = run.write("snapshot", lambda: _snapshot_rows(filtered).union(run.read("snapshot")) if state["snapshot"]
                         else _snapshot_rows(filtered))
    run.write(catalog.removeprefix(f"{run.folder}/"), lambda: _lines(filtered).select("line"), "text")
    forwarded = filtered.count()
    return {"rejects": rejects, "catalog": catalog, "snapshot": snapshot, "forwarded": forwarded,
            "catalog_lines": state["catalog_lines"] + forwarded}


def moderate_into_store(spark: SparkSession, goods: DataFrame, blocked: DataFrame, folder: str) -> None:
    """Fill a new store from a goods topic. A store that holds a run stays as it is."""
    if runs.last_run(spark, folder) is None:
        run = _Run(spark, folder, "goods", "all")
        run.state["blocked"] = run.write("blocked", lambda: _categories(blocked))
        run.finish(**_moderate(run, goods))


def apply_blocked_list(spark: SparkSession, blocked: DataFrame, folder: str,
                       kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Put a new list of blocked categories in force for all that a store holds.

    Forwarded records that the list blocks leave the catalog and join the
    rejects (``withdraw``); records that only the old list blocked leave the rejects,
    and join ``filtered_goods`` and the catalog with their own offsets
    (``release``). Returns one row for each; an unchanged list changes nothing.

    Nothing is moderated again: snapshot and rejects hold each record's category,
    so records are told apart by joining them to the few categories that changed. Both
    tables and the catalog are copied in one pass without a shuffle, and
    readers follow the old versions until the run ends.
    """
    last = runs.last_run(spark, folder)
    if last is None:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    new, old = _categories(blocked), spark.read.parquet(last["blocked"])
    change = new.withColumn("_action", F.lit("withdraw")).join(old, "category", "left_anti").union(
        old.withColumn("_action", F.lit("release")).join(new, "category", "left_anti")).checkpoint()
    if change.isEmpty():
        return spark.createDataFrame([], CHANGE_SCHEMA)
    digest = change.agg(F.sum(F.xxhash64("category", "_action").cast("decimal(38,0)"))).first()[0]
    run = _Run(spark, folder, "blocked", str(digest), kafka_options)

    listed = join_small_or_salted(run.read("snapshot"), change.where("_action = 'withdraw'"), "category", "left")
    refused = join_small_or_salted(run.read("rejects").drop("batch"), change.where("_action = 'release'"), "category", "left")
    withdrawn, released = listed.where("_action is not null"), refused.where("_action is not null")
    changes = run.write("changes", lambda: withdrawn.withColumnRenamed("line_no", "offset").unionByName(
        released, allowMissingColumns=True).select("offset", "product_id", "category", F.col("_action").alias("action")))
    filtered = run.append("filtered_goods", lambda: _forwarded(P.serialize_products(released)))

    columns = [*SNAPSHOT_COLUMNS, "timestamp"]
    snapshot = run.write("snapshot", lambda: listed.where("_action is null").select(columns)
                         .union(_snapshot_rows(filtered).select(columns)))
    catalog, rejects = f"catalog/version={run.name}", f"rejects/version={run.name}"
    run.write(catalog, lambda: spark.read.parquet(snapshot).select("raw"), "text")
    run.write(rejects, lambda: refused.where("_action is null").drop("_action").unionByName(withdrawn.select(
        F.col("line_no").alias("offset"), F.lit(P.BLOCKED_CATEGORY).alias("reason"), "timestamp",
        F.col("raw").cast("binary").alias("value"), "product_id", "category")))
    run.finish(snapshot=snapshot, catalog=f"{run.folder}/{catalog}", rejects=f"{run.folder}/{rejects}",
               blocked=run.write("blocked", lambda: new), catalog_lines=spark.read.parquet(snapshot).count())
    return spark.read.parquet(changes)


def _publish_files(run: _Run, submissions: str) -> dict[str, Any]:
    """Judge the files of a folder, publish the valid ones to ``goods`` and keep the others in quarantine."""
    spark, first_offset = run.spark, run.state["next_offset"]

    def judged() -> DataFrame:
        with small_files(spark):
            checked = FILES.validate_files(FILES.read_product_documents(spark, submissions), "raw").checkpoint()
        return checked.orderBy("modified_at", "source_file").select(
            "source_file", "modified_at", "reason", "document", F.when(~F.col("valid"), F.col("raw")).alias("content"),
            F.when(F.col("valid"), F.monotonically_increasing_id() + first_offset).alias("offset"))

    intake = spark.read.parquet(run.write("intake", judged))
    run.append("goods", lambda: TOP.to_envelope(intake.where("offset is not null"), "goods", value="document",
                                                key="source_file", offset="offset", timestamp="modified_at"))
    files, published, last = intake.agg(F.count("*"), F.count("offset"), F.max("offset")).first()
    return {"files": files, "published": published, "next_offset": first_offset if last is None else last + 1}


def _answer(run: _Run, requests: DataFrame) -> dict[str, Any]:
    """Log the requests, answer them from the snapshot and publish the most requested term of all runs."""
    spark, state = run.spark, run.state
    run.append("queries", lambda: TOP.to_envelope(S.search_events(requests), "queries", offset="request_id",
                                                  timestamp="requested_at"))
    asked = requests.groupBy(F.col("term").alias("message")).agg(F.count("*").alias("counter")).checkpoint()
    folded = asked.groupBy(F.lower("message").alias("term_folded")).agg(F.sum("counter").alias("requests"))
    found = S.hits_per_folded_term(S.NameIndex.of_catalog(run.read("snapshot")), folded) if state["snapshot"] else None
    answered = found.join(folded, "term_folded").agg(F.sum("requests")).first()[0] if found is not None else 0
    terms = run.write("terms", lambda: (asked.union(run.read("terms")) if state["terms"] else asked)
                      .groupBy("message").agg(F.sum("counter").alias("counter")))
    leader = POP.top_searches(spark.read.parquet(terms), 1).select("message").first()
    if leader is not None:
        run.append("recommendations", lambda: TOP.to_envelope(spark.range(0, 1, 1, 1), "recommendations",
                                                              value=F.lit(leader["message"]),
                                                              offset=F.lit(state["number"])))
    return {"requests": asked.agg(F.coalesce(F.sum("counter"), F.lit(0))).first()[0], "answered": answered or 0,
            "terms": terms, "recommendation": leader["message"] if leader is not None else ""}


def run_weeks(spark: SparkSession, submissions: str, requests: DataFrame, blocked: DataFrame, folder: str,
              kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Run the marketplace for every UTC week that the store at ``folder`` has not seen, in order.

    ``submissions`` holds product files in one folder per week, ``week_start=<its
    Monday>``; ``requests`` are the searches (``request_id``, ``term``,
    ``requested_at``). A run ingests the week's files, moderates them by ``blocked``, adds
    what may be sold to the catalog, answers the week's requests from the whole catalog so far and
    publishes the term requested most so far. Returns one row per run with its figures.

    Call it again with the same folder to go on: finished weeks add nothing, and an
    interrupted one is finished. A changed ``blocked`` first applies to what the store holds. With
    ``kafka_options`` every record also goes to the broker's topics, where an interrupted run may repeat some.
    """
    weeks = {name.removeprefix("week_start=") for name in fs.child_dirs(spark, submissions) if name.startswith("week_start=")}
    dated = requests.withColumn("_week", utc_week_start(F.col("requested_at")))
    weeks |= {str(week) for week, in dated.select("_week").distinct().collect()}
    last = runs.last_run(spark, folder)
    done = str(last["week_start"]) if last is not None and last["week_start"] else ""
    for week in sorted(week for week in weeks if week > done):
        run = _Run(spark, folder, "week", week, kafka_options)
        run.state["blocked"] = run.state["blocked"] or run.write("blocked", lambda: _categories(blocked))
        values: dict[str, Any] = {"week_start": dt.date.fromisoformat(week), "files": 0, "published": 0, "forwarded": 0}
        source = f"{submissions.rstrip('/')}/week_start={week}"
        if fs.exists(spark, source):
            values |= _publish_files(run, source)
            values |= _moderate(run, spark.read.schema(TOP.ENVELOPE).parquet(f"{run.folder}/goods/batch={run.name}"))
            run.state |= {key: values[key] for key in STATE if key in values}
        values |= _answer(run, dated.where(F.col("_week") == F.lit(week).cast("date")))
        run.finish(**values)
    return runs.all_runs(spark, folder, RUN_SCHEMA).where("kind = 'week'").select(*WEEKLY_COLUMNS)


def apply_new_blocked_list(spark: SparkSession, tables: str, categories: tuple[str, ...] = ("Оружие", "Продукты"),
                           folder: str | None = None) -> DataFrame:
    """Replace the list of blocked categories that all goods were moderated with.

    Returns the records that leave the catalog or enter it. ``folder`` keeps the store: a first call
    moderates the goods topic into it by the table's list, and later ones only apply their list."""
    store = folder or work_folder(spark, "blocked_list")
    moderate_into_store(spark, read_table(spark, tables, "goods"), read_table(spark, tables, "blocked_categories"), store)
    return apply_blocked_list(spark, P.blocked_table(spark, categories), store)
