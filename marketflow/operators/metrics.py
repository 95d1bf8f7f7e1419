"""Broker metric normalization: raw JMX samples to named, typed, labelled series.

A sample's ``bean`` reads ``domain<type=T, name=N, k=v, ...><>Attribute``. The
rules below are tried in order against the whole bean; the first that matches
names the series (its template with captures filled, lower-cased, and every
character outside ``[a-z0-9_:]`` replaced by ``_``), gives its type and builds
its labels (captures filled, not lower-cased, empty values kept, a repeated key
keeping its last value). Samples no rule matches are dropped. Captures are
greedy, as in Java regular expressions, which Spark uses.

The rules run JVM-side: a literal array of rules is filtered by a whole-bean
regular-expression match and the first survivor's templates are filled by
``regexp_replace``; no Python runs per sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.common import join_small_or_salted


@dataclass(frozen=True)
class Rule:
    pattern: str
    name: str
    type: str
    labels: tuple[tuple[str, str], ...] = ()


# The exporter's rewrite rules, in their configured order: pattern, name
# template, type and label templates.
RULES: tuple[Rule, ...] = (
    Rule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value",
         "kafka_server_$1_$2", "GAUGE",
         (("clientId", "$3"), ("topic", "$4"), ("partition", "$5"))),
    Rule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>Value",
         "kafka_server_$1_$2", "GAUGE",
         (("clientId", "$3"), ("broker", "$4:$5"))),
    Rule(r"kafka.coordinator.(\w+)<type=(.+), name=(.+)><>Value",
         "kafka_coordinator_$1_$2_$3", "GAUGE"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, (.+)=(.+), (.+)=(.+)><>Count",
         "kafka_$1_$2_$3_total", "COUNTER", (("$4", "$5"), ("$6", "$7"))),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, (.+)=(.+)><>Count",
         "kafka_$1_$2_$3_total", "COUNTER", (("$4", "$5"),)),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*><>Count",
         "kafka_$1_$2_$3_total", "COUNTER"),
    Rule(r"kafka.server<type=(.+), user=(.+), client-id=(.+)><>([a-z-]+)",
         "kafka_server_quota_$4", "GAUGE",
         (("resource", "$1"), ("user", "$2"), ("clientId", "$3"))),
    Rule(r"kafka.server<type=(.+), client-id=(.+)><>([a-z-]+)",
         "kafka_server_quota_$3", "GAUGE", (("resource", "$1"), ("clientId", "$2"))),
    Rule(r"kafka.server<type=(.+), user=(.+)><>([a-z-]+)",
         "kafka_server_quota_$3", "GAUGE", (("resource", "$1"), ("user", "$2"))),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>Value",
         "kafka_$1_$2_$3", "GAUGE", (("$4", "$5"), ("$6", "$7"))),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>Value",
         "kafka_$1_$2_$3", "GAUGE", (("$4", "$5"),)),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)><>Value",
         "kafka_$1_$2_$3", "GAUGE"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>Count",
         "kafka_$1_$2_$3_count", "COUNTER", (("$4", "$5"), ("$6", "$7"))),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*), (.+)=(.+)><>(\d+)thPercentile",
         "kafka_$1_$2_$3", "GAUGE", (("$4", "$5"), ("$6", "$7"), ("quantile", "0.$8"))),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>Count",
         "kafka_$1_$2_$3_count", "COUNTER", (("$4", "$5"),)),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*)><>(\d+)thPercentile",
         "kafka_$1_$2_$3", "GAUGE", (("$4", "$5"), ("quantile", "0.$6"))),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)><>Count",
         "kafka_$1_$2_$3_count", "COUNTER"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)><>(\d+)thPercentile",
         "kafka_$1_$2_$3", "GAUGE", (("quantile", "0.$4"),)),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*><>MeanRate",
         "kafka_$1_$2_$3_percent", "GAUGE"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*><>Value",
         "kafka_$1_$2_$3_percent", "GAUGE"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*, (.+)=(.+)><>Value",
         "kafka_$1_$2_$3_percent", "GAUGE", (("$4", "$5"),)),
)


def _anchored(pattern: str) -> str:
    return rf"^(?:{pattern})\z"


def _rule_table() -> Column:
    """The rules as one literal array of structs, in order."""
    return F.array(*[F.struct(
        F.lit(_anchored(r.pattern)).alias("pattern"), F.lit(r.name).alias("name"),
        F.lit(r.type).alias("type"),
        F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value"))
                  for k, v in r.labels]).cast("array<struct<key:string,value:string>>")
        .alias("labels")) for r in RULES])


def with_series(df: DataFrame, bean_col: str = "bean") -> DataFrame:
    """Add ``_series``: the (name, type, labels) struct of the first rule that
    matches the whole bean, or null.

    The chosen rule and its filled label entries are materialized as columns
    of their own, so the rule search runs once per row. Templates are filled by
    ``regexp_replace`` with the rule's pattern, whose replacement string reads
    ``$n`` as capture n."""
    bean = F.col(bean_col)
    rule = F.col("_rule")

    def fill(template: Column) -> Column:
        return F.regexp_replace(bean, rule["pattern"], template)

    staged = df.withColumn("_rule", F.try_element_at(
        F.filter(_rule_table(), lambda r: F.regexp_like(bean, r["pattern"])), F.lit(1)))
    staged = staged.withColumn("_entries", F.transform(rule["labels"], lambda lab: F.struct(
        fill(lab["key"]).alias("key"), fill(lab["value"]).alias("value"))))
    entries = F.col("_entries")
    # A repeated key keeps its last value: drop entries whose key recurs later.
    last_wins = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
        lambda x: x["key"] == e["key"]))
    name = F.regexp_replace(F.lower(fill(rule["name"])), "[^a-z0-9_:]", "_")
    series = F.when(rule.isNotNull(), F.struct(
        name.alias("name"), rule["type"].alias("type"),
        F.map_from_entries(last_wins).alias("labels")))
    return staged.withColumn("_series", series).drop("_rule", "_entries")


def bean_series(samples: DataFrame) -> DataFrame:
    """One row per distinct bean with its ``_series`` (null when unmatched).

    Beans repeat across samples, so the rules run once per bean. The bean
    table is checkpointed to the shared folder: without that cut the optimizer
    pushes a filter on ``_series`` below the de-duplication and the rules run
    on every sample again."""
    return with_series(samples.select("bean").distinct()).checkpoint()


def _project(with_series_df: DataFrame) -> DataFrame:
    return with_series_df.filter(F.col("_series").isNotNull()).select(
        "ts", "instance", F.col("_series.name").alias("name"),
        F.col("_series.type").alias("type"), F.col("_series.labels").alias("labels"),
        "value")


def normalize_metrics(samples: DataFrame) -> DataFrame:
    """Samples as series: ``ts``, ``instance``, ``name``, ``type``, ``labels``,
    ``value``; unmatched samples are dropped, repeated rows kept.

    The distinct beans are normalized, then joined back to the samples; the
    bean table is broadcast after its size is checked (so the samples are not
    shuffled), or else joined with the samples salted, so a hot bean is spread
    over many tasks."""
    beans = bean_series(samples).filter(F.col("_series").isNotNull())
    return _project(join_small_or_salted(samples, beans, "bean"))


def unmatched_beans(samples: DataFrame) -> DataFrame:
    """Distinct beans no rule matches, with their samples and distinct
    instances. Beans are aggregated (and the small result checkpointed)
    first, so the rules run once per bean."""
    per_bean = samples.groupBy("bean").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("instance").alias("instances")).checkpoint()
    return with_series(per_bean).filter(F.col("_series").isNull()).drop("_series")


def labels_text(labels: Column) -> Column:
    """Labels as ``k=v`` pairs sorted by key in binary order, joined by ','."""
    pairs = F.array_sort(F.map_entries(labels))
    return F.array_join(F.transform(pairs, lambda e: F.concat(e["key"], F.lit("="),
                                                              e["value"])), ",")


def series_latest(series: DataFrame) -> DataFrame:
    """Per (instance, name, labels): the latest ``ts``, the value then (the
    largest when several share it, NaN above every number) and ``samples``.
    Null values are ignored."""
    keyed = series.filter(F.col("value").isNotNull())\
        .withColumn("labels", labels_text(F.col("labels")))
    return keyed.groupBy("instance", "name", "labels").agg(
        F.max(F.struct("ts", "value")).alias("last"), F.count(F.lit(1)).alias("samples"))\
        .select("instance", "name", "labels", F.col("last.ts").alias("ts"),
                F.col("last.value").alias("value"), "samples")


# Width of the time buckets a counter series is ordered in, in microseconds.
COUNTER_BUCKET_MICROS = 60_000_000
# What tells series apart; ``labels`` as text.
SERIES = ["instance", "name", "type", "labels"]


def _distinct_samples(series: DataFrame, bucket_micros: int) -> DataFrame:
    """Samples with a number as value, those of a series equal in ts and value once, with their time bucket."""
    usable = series.where(F.col("value").isNotNull() & ~F.isnan("value"))\
        .withColumn("labels", labels_text(F.col("labels")))
    return usable.select(*SERIES, "ts", "value").dropDuplicates([*SERIES, "ts", "value"])\
        .withColumn("bucket", F.floor(F.unix_micros("ts") / F.lit(bucket_micros)))


def _bucket_increases(samples: DataFrame) -> DataFrame:
    """Per series and time bucket: first and last ``ts``, ``samples``, their smallest, largest and summed values,
    the ``last`` (ts, value), and ``increase``: how far the values rose since the series'
    previous sample, a drop being a reset to zero (the new value then counts whole).

    A series is never ordered in one task: samples are ordered within time
    buckets of the series, and each bucket's first sample is paired with the
    last sample of the series' previous non-empty bucket through a window over
    the per-bucket summaries (one row per series and bucket)."""
    def step(previous: Column, current: Column) -> Column:
        return F.when(previous.isNull(), F.lit(0.0))\
            .when(current >= previous, current - previous).otherwise(current)

    in_bucket = Window.partitionBy(*SERIES, "bucket").orderBy("ts", "value")
    inner = samples.withColumn("step", step(F.lag("value").over(in_bucket), F.col("value")))\
        .groupBy(*SERIES, "bucket").agg(
            F.sum("step").alias("inner"), F.count(F.lit(1)).alias("samples"),
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("value").alias("sum_value"),
            F.min(F.struct("ts", "value")).alias("first"),
            F.max(F.struct("ts", "value")).alias("last"))
    across = Window.partitionBy(*SERIES).orderBy("bucket")
    return inner.withColumn("increase", F.col("inner") + step(F.lag("last.value").over(across), F.col("first.value")))


def counter_increase(series: DataFrame, bucket_micros: int = COUNTER_BUCKET_MICROS) -> DataFrame:
    """Per counter series: the total increase over the period, allowing for resets. Rows equal in ts and
    value count once; samples are ordered by ts, then value."""
    counters = _distinct_samples(series.where(F.col("type") == "COUNTER"), bucket_micros)
    return _bucket_increases(counters).groupBy("instance", "name", "labels").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("samples").alias("samples"), F.sum("increase").alias("increase"))


def hourly_rollup(series: DataFrame, bucket_micros: int = COUNTER_BUCKET_MICROS) -> DataFrame:
    """Per series and UTC hour with samples: their number, smallest, largest, mean and last value (the largest, if
    several share the last ts), and for counters how far they rose since the sample before, also one of an earlier hour.

    A counter's hourly increases add up to its :func:`counter_increase`. ``bucket_micros`` must divide an hour."""
    buckets = _bucket_increases(_distinct_samples(series, bucket_micros))
    hour = F.timestamp_micros(F.floor(F.col("bucket") * bucket_micros / F.lit(3_600_000_000)) * 3_600_000_000)
    return buckets.groupBy(hour.alias("hour_start"), *SERIES).agg(
        F.sum("samples").alias("samples"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        (F.sum("sum_value") / F.sum("samples")).alias("mean_value"), F.max("last").alias("last"),
        F.sum("increase").alias("increase"))\
        .select("hour_start", *SERIES, "samples", "min_value", "max_value", "mean_value", F.col("last.value").alias("last_value"),
                F.when(F.col("type") == "COUNTER", F.col("increase")).alias("increase"))
