"""Reports that follow each load and detection run.

Each report is a small aggregate over a large input; none collects rows to
the Spark driver.  Top-k reports use a sort with a limit, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import percent_half_even, rules
from loglens.functions.classify import is_exact_label


def filter_by_label(df: DataFrame, label: str, column: str = "anomaly_label") -> DataFrame:
    return df.where(F.col(column) == label)


def label_distribution(results: DataFrame) -> DataFrame:
    """Rows per tier, in label order."""
    return (results.groupBy("anomaly_label").agg(F.count(F.lit(1)).alias("rows"))
                   .orderBy("anomaly_label"))


def with_correct_flag(results: DataFrame) -> DataFrame:
    """1 when a CRITIQUE block is truly anomalous or a NORMAL block truly
    normal; SUSPECT is never correct."""
    critique, normal = rules.TIER_NAMES[2], rules.TIER_NAMES[0]
    correct = (F.when((F.col("anomaly_label") == critique) & (F.col("is_truly_anomaly") == 1), 1)
                .when((F.col("anomaly_label") == normal) & (F.col("is_truly_anomaly") == 0), 1)
                .otherwise(0))
    return results.withColumn("correct", correct.cast("int"))


def score_against_truth(scored: DataFrame) -> DataFrame:
    """One row: correct blocks, all blocks and their percentage (accuracy,
    double precision, two places, halves to even; NULL without blocks)."""
    return (scored.agg(F.coalesce(F.sum("correct"), F.lit(0)).cast("bigint").alias("correct_blocks"),
                       F.count(F.lit(1)).alias("total_blocks"))
                  .withColumn("accuracy_pct", percent_half_even("correct_blocks", "total_blocks")))


def top_critical_blocks(results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` CRITIQUE blocks with the highest anomaly rate, then most
    anomalous events, then block id; numbered from 1."""
    order = [F.col("anomaly_rate").desc(), F.col("anomaly_events").desc(), F.col("block_id").asc()]
    top = (filter_by_label(results, rules.TIER_NAMES[2]).orderBy(*order).limit(n)
           .select("block_id", "total_events", "anomaly_events", "anomaly_rate"))
    # The window sees at most n rows, those left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")


def critical_sources(results: DataFrame, key, n: int = 10) -> DataFrame:
    """``n`` CRITIQUE rows, the first by key order."""
    return filter_by_label(results, rules.TIER_NAMES[2]).orderBy(*key).limit(n)


def with_position(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Number the rows 1..n in a total ``order`` without a single-partition
    window.

    Rows are range-partitioned and sorted on the order and tagged with their
    partition and index, then saved, so every later read sees the same
    tags.  Each partition's
    row count (one row per partition) gives its starting offset, and a row's
    position is that offset plus its index inside the partition.
    """
    from loglens.session import checkpointed

    ranked = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                            .withColumn("_part", F.spark_partition_id())
                            .withColumn("_idx", F.monotonically_increasing_id()), "ranked")
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_idx").alias("_first"))
    # The offsets window runs over one row per partition, not per data row.
    offsets = sizes.withColumn(
        "_start", F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)))
    joined = ranked.join(F.broadcast(offsets.select("_part", "_start", "_first")), "_part")
    position = (F.col("_start") + F.col("_idx") - F.col("_first") + F.lit(1)).cast("int")
    return joined.withColumn(name, position).drop("_part", "_idx", "_start", "_first")


def line_counts(lines: DataFrame, matched, suspicious=None) -> DataFrame:
    """lines_read, parsed, rejected (and suspicious) over a table of lines,
    in one pass; ``matched`` and ``suspicious`` are boolean columns."""
    aggs = [F.count(F.lit(1)).alias("lines_read"), F.count_if(matched).alias("parsed")]
    if suspicious is not None:
        aggs.append(F.count_if(matched & suspicious).alias("suspicious"))
    out = lines.agg(*aggs).withColumn("rejected", F.col("lines_read") - F.col("parsed"))
    cols = ["lines_read", "parsed", "rejected"] + (["suspicious"] if suspicious is not None else [])
    return out.select(*cols)


def label_stats(labels: DataFrame, deduped: DataFrame) -> DataFrame:
    """Rows of the label file, distinct blocks listed (NULL counted once)
    and blocks whose winning label is exactly Anomaly."""
    rows = labels.agg(F.count(F.lit(1)).alias("label_rows"))
    blocks = deduped.agg(F.count(F.lit(1)).alias("labelled_blocks"),
                         F.count_if(is_exact_label("label")).alias("anomaly_blocks"))
    # Two single-row aggregates, merged into one row.
    merged = rows.unionByName(blocks, allowMissingColumns=True)
    return merged.agg(F.max("label_rows").alias("label_rows"),
                      F.max("labelled_blocks").alias("labelled_blocks"),
                      F.max("anomaly_blocks").alias("anomaly_blocks"))


def label_value_counts(labels: DataFrame, deduped: DataFrame) -> DataFrame:
    """How often each label spelling occurs in the file and among the
    winning labels, and whether it counts as anomalous."""
    in_file = labels.groupBy("label").agg(F.count(F.lit(1)).alias("label_rows"))
    final = deduped.groupBy("label").agg(F.count(F.lit(1)).alias("final_blocks"))
    joined = in_file.join(final, in_file["label"].eqNullSafe(final["label"]), "left").select(
        in_file["label"], "label_rows",
        F.coalesce(F.col("final_blocks"), F.lit(0)).alias("final_blocks"))
    return joined.withColumn("counts_as_anomaly", is_exact_label("label"))


def table_counts(spark: SparkSession, names) -> DataFrame:
    """Stored row count per table, one row each."""
    frames = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def risk_level_counts(mart: DataFrame) -> DataFrame:
    """Candidates, events and suspicious events per log source and risk level."""
    return mart.groupBy("log_source", "risk_level").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sum("total_events").cast("bigint").alias("events"),
        F.sum("suspicious_events").cast("bigint").alias("suspicious_events"))


def attack_type_counts(staged: DataFrame) -> DataFrame:
    """Events per log source and attack type, with the suspicious ones and
    those without an address (which the mart leaves out)."""
    return staged.groupBy("log_source", "attack_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_suspicious")).alias("suspicious_events"),
        F.count_if(F.col("source_ip").isNull()).alias("events_without_address"))


def detection_quality(results: DataFrame) -> DataFrame:
    """Confusion matrix of the CRITIQUE tier against the truth flag, with
    precision, recall and F1 (NULL where a denominator is 0)."""
    crit = F.col("anomaly_label") == rules.TIER_NAMES[2]
    truth = F.col("is_truly_anomaly") == 1
    cells = results.agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(truth).alias("anomalous_blocks"),
        F.count_if(crit & truth).alias("tp"),
        F.count_if(crit & ~truth).alias("fp"),
        F.count_if(~crit & truth).alias("fn"),
        F.count_if(~crit & ~truth).alias("tn"))
    precision = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = cells.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def hourly_events(events: DataFrame) -> DataFrame:
    """Events and suspicious events per log source and hour of event time;
    rows without a valid time are left out.

    Untimed rows all fall into the NULL hour, whose count of timed rows is
    0, so they are dropped after the aggregate.  A filter on the time
    itself would be pushed down to the scan and re-derive the time there.
    """
    timed = F.col("event_time").isNotNull()
    t = F.col("event_time")
    # Built from the time's own fields: no session time zone is involved.
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)).alias("hour")
    counts = events.groupBy("log_source", hour).agg(
        F.count_if(timed).alias("events"),
        F.count_if(timed & F.col("is_suspicious")).alias("suspicious_events"))
    return counts.where(F.col("events") > 0)


def host_activity(events: DataFrame) -> DataFrame:
    """Per log source and host: events, suspicious events, distinct source
    addresses named, and the first and last event time."""
    return events.groupBy("log_source", "hostname").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_suspicious")).alias("suspicious_events"),
        F.count_distinct("source_ip").alias("source_addresses"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))


def attack_source_spread(events: DataFrame) -> DataFrame:
    """Per source address: suspicious events, the hosts and log sources it
    reached with them, and all its events; addresses with no suspicious
    event are left out.  Addresses reaching many hosts are scanners."""
    suspicious = F.col("is_suspicious")
    spread = (events.groupBy("source_ip").agg(
        F.count_if(suspicious).alias("suspicious_events"),
        F.count_distinct(F.when(suspicious, F.col("hostname"))).alias("hosts"),
        F.count_distinct(F.when(suspicious, F.col("log_source"))).alias("log_sources"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.col("source_ip")).alias("_keyed")))
    return spread.where((F.col("_keyed") > 0) & (F.col("suspicious_events") > 0)).drop("_keyed")


def component_error_rates(counts: DataFrame) -> DataFrame:
    """Per HDFS component counts (see ``component_counts``) with the ERROR
    share of its events (percent, two places, halves up)."""
    from loglens.functions import percent_half_up

    return counts.withColumn("error_rate", percent_half_up("error_events", "events"))


def daily_attack_trend(staged_with_time: DataFrame) -> DataFrame:
    """Per day of event time (midnight, without time zone), log source and
    attack type: events, suspicious events and distinct source addresses;
    rows without a valid time are left out (their NULL day has no timed
    row)."""
    t = F.col("event_time")
    day = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.lit(0), F.lit(0), F.lit(0)).alias("day")
    counts = staged_with_time.groupBy(day, "log_source", "attack_type").agg(
        F.count_if(t.isNotNull()).alias("events"),
        F.count_if(t.isNotNull() & F.col("is_suspicious")).alias("suspicious_events"),
        F.count_distinct("source_ip").alias("source_addresses"))
    return counts.where(F.col("events") > 0)


def block_lifecycle(counts: DataFrame) -> DataFrame:
    """Per block: first and last event time, the seconds between them, the
    events and components that touched it, and its truth flag."""
    seconds = (F.unix_timestamp(F.col("last_event").cast("timestamp"))
               - F.unix_timestamp(F.col("first_event").cast("timestamp")))
    return counts.withColumn("lifetime_seconds", seconds.cast("long"))


def suspicious_bursts(events: DataFrame, minutes: int = 10, threshold: int = 5) -> DataFrame:
    """Per source address, log source and ``minutes``-long window of event
    time (aligned to the hour): suspicious events, kept where there are at
    least ``threshold``; events without an address or a valid time are left
    out.  A burst of failed logins from one address is a password-guessing
    attack."""
    t = F.col("event_time")
    start_minute = F.floor(F.minute(t) / F.lit(minutes)).cast("int") * F.lit(minutes)
    start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), start_minute, F.lit(0))
    counts = events.groupBy("source_ip", "log_source", start.alias("window_start")).agg(
        F.count_if(F.col("is_suspicious") & t.isNotNull()).alias("suspicious_events"),
        F.count(F.col("source_ip")).alias("_keyed"))
    return counts.where((F.col("_keyed") > 0) & (F.col("suspicious_events") >= threshold)).drop("_keyed")


def running_max_per_file(rows: DataFrame, value: str, inclusive: bool, purpose: str = "running-max") -> DataFrame:
    """Add ``_previous``: the largest ``value`` among rows of the same
    (log_source, file) with a smaller ``line_no`` (or smaller or equal,
    when ``inclusive``).

    A per-file window would put a file holding a large share of all rows into
    one task.  Instead the rows are range-partitioned on (log_source, file,
    line_no), which splits a large file over many partitions; a running
    maximum is taken inside each partition, and each partition receives the
    maximum of the same file's earlier partitions from a summary that has one
    row per partition and file.
    """
    from loglens.session import checkpointed

    order = ["log_source", "file", "line_no"]
    placed = checkpointed(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), purpose)
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_part", "log_source", "file").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, frame_end)
    summary = placed.groupBy("_part", "log_source", "file").agg(F.max(value).alias("_part_max"))
    earlier_parts = Window.partitionBy("log_source", "file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carried", F.max("_part_max").over(earlier_parts)).drop("_part_max")
    out = placed.withColumn("_local", F.max(value).over(within)).join(carried, ["_part", "log_source", "file"], "left")
    return out.withColumn("_previous", F.greatest(F.col("_local"), F.col("_carried"))).drop(
        "_part", "_local", "_carried")


def late_lines(events: DataFrame) -> DataFrame:
    """Lines whose event time is earlier than that of some earlier line
    (smaller ``line_no``) of the same file, with the latest earlier time and
    how many seconds the line is late.  The latest earlier time comes from
    ``running_max_per_file``, which never holds a whole file in one task."""
    order = ["log_source", "file", "line_no"]
    rows = running_max_per_file(events.select(*order, "event_time"), "event_time", inclusive=False, purpose="late-lines")
    out = rows.withColumnRenamed("_previous", "previous_latest").where(F.col("event_time") < F.col("previous_latest"))
    seconds = F.unix_timestamp(F.col("previous_latest").cast("timestamp")) - F.unix_timestamp(F.col("event_time").cast("timestamp"))
    return out.select(*order, "event_time", "previous_latest", seconds.cast("long").alias("seconds_late"))


def repeated_line_runs(lines: DataFrame) -> DataFrame:
    """Runs of consecutive line numbers of one file that occur more than once
    (lines delivered again): first and last line number, positions in the
    run and rows in the run.

    Positions are counted per (log_source, file, line_no) first.  A repeated
    position starts a run when the position before it is not repeated (an
    anti join); every repeated position then belongs to the latest start at
    or before it, found by ``running_max_per_file``.
    """
    key = ["log_source", "file", "line_no"]
    repeated = (lines.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") > 1))
    before = repeated.select("log_source", "file", (F.col("line_no") + 1).alias("line_no"))
    starts = repeated.join(before, key, "left_anti").select(*key, F.col("line_no").alias("_start"))
    tagged = repeated.join(starts, key, "left")
    runs = running_max_per_file(tagged, "_start", inclusive=True, purpose="repeated-runs")
    return runs.groupBy("log_source", "file", F.col("_previous").alias("first_line")).agg(
        F.max("line_no").alias("last_line"), F.count(F.lit(1)).alias("positions"),
        F.sum("copies").cast("long").alias("rows"))


def top_attack_sources(staged: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` source addresses with the most suspicious events over all
    log sources, ties by address, numbered from 1, with all their events and
    the attack types of their suspicious events (sorted, comma-joined; the
    set holds at most one entry per attack type)."""
    suspicious = F.col("is_suspicious")
    per_ip = (staged.groupBy("source_ip").agg(
        F.count_if(suspicious).alias("suspicious_events"),
        F.count(F.lit(1)).alias("events"),
        F.array_join(F.array_sort(F.collect_set(F.when(suspicious, F.col("attack_type")))), ",").alias("attack_types"),
        F.count(F.col("source_ip")).alias("_keyed"))
        .where((F.col("_keyed") > 0) & (F.col("suspicious_events") > 0)).drop("_keyed"))
    order = [F.col("suspicious_events").desc(), F.col("source_ip").asc()]
    top = per_ip.orderBy(*order).limit(n)
    # The window sees at most n rows, those left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      "source_ip", "suspicious_events", "events", "attack_types")


def host_first_contact(events: DataFrame) -> DataFrame:
    """Per log source, host and source address with suspicious events on
    that host: the first event time of the address there, its first
    suspicious event time and the seconds between them."""
    t = F.col("event_time")
    first_bad = F.min(F.when(F.col("is_suspicious"), t))
    counts = events.groupBy("log_source", "hostname", "source_ip").agg(
        F.min(t).alias("first_contact"), first_bad.alias("first_suspicious"),
        F.count(F.col("source_ip")).alias("_keyed"))
    seconds = (F.unix_timestamp(F.col("first_suspicious").cast("timestamp"))
               - F.unix_timestamp(F.col("first_contact").cast("timestamp")))
    return (counts.where((F.col("_keyed") > 0) & F.col("first_suspicious").isNotNull()).drop("_keyed")
                  .withColumn("seconds_before_attack", seconds.cast("long")))


def block_error_components(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Per truly anomalous block: its WARN and ERROR events, and the
    components that logged them in order of their first such event (ties by
    name, comma-joined).  Events are reduced per (block, component) first,
    so a block holds one row per component before it is grouped."""
    from loglens.operators.labels import keep_anomalous

    troubled = events.where(F.col("log_level").isin("WARN", "ERROR"))
    pairs = troubled.groupBy("block_id", "component").agg(
        F.min("event_time").alias("first_seen"), F.count(F.lit(1)).alias("events"))
    pairs = keep_anomalous(pairs, labels)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("first_seen"), F.col("component"))))
    return pairs.groupBy("block_id").agg(
        F.sum("events").cast("long").alias("trouble_events"),
        F.min("first_seen").alias("first_trouble"),
        F.array_join(F.transform(ordered, lambda s: s.getField("component")), ",").alias("components"))
