"""Web access-log analytics.

Raw lines follow the Common Log Format: ``host - - [dd/Mon/yyyy:HH:mm:ss zone]
"METHOD /path PROTOCOL" status bytes``.  A line is split at every space that
lies outside double quotes; a well-formed request has exactly eight fields.
Everything else is quarantined with its ``line_id`` and text.

Reports aggregate with partial (map-side) aggregation first, so a crawler
host that sends a large share of all requests is pre-counted inside every
task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import (
    emit_if,
    epoch_micros,
    log_timestamp,
    signed_whole,
    split_outside_quotes,
    whole_units_between,
)
from tablecraft.operators.ordered import consecutive_pairs, max_before, with_index
from tablecraft.operators.ranking import top_k
from tablecraft.operators.relational import collect_by_key
from tablecraft.operators.sampling import sample_distinct, sample_with_replacement
from tablecraft.session import source_table_path
from tablecraft.sources.store import overwrite_table
from tablecraft.sources.tables import read_raw

REQUEST_COLUMNS = ["line_id", "host", "ts", "method", "request", "status", "bytes"]
FIELD_COUNT = 8


# ---------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_outside_quotes(F.col("line")))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed requests from raw log lines; lines without exactly 8 fields are left out.

    ``ts`` is the bracketed clock time as written (zone ignored, NULL when
    unreadable); ``request`` keeps its quotes; ``method`` is the request's
    first token without the opening quote, case kept; ``status`` stays text;
    ``bytes`` is NULL unless field 7 is a whole number.
    """
    request = F.get("_f", 5)
    row = F.struct(
        F.size("_f").alias("_n"),
        F.get("_f", 0).alias("host"),
        log_timestamp(F.get("_f", 3)).alias("ts"),
        F.regexp_replace(F.substring_index(request, " ", 1), '^"', "").alias("method"),
        request.alias("request"),
        F.get("_f", 6).alias("status"),
        signed_whole(F.get("_f", 7)).alias("bytes"),
    )
    parsed = _with_fields(lines).select("line_id", emit_if(row, lambda r: r["_n"] == FIELD_COUNT))
    return parsed.drop("_n")


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Raw lines that are not well-formed requests, with ``line_id`` and ``line``."""
    return _with_fields(lines).where(F.size("_f") != FIELD_COUNT).select("line_id", "line")


def request_path(request: str = "request"):
    """The resource of a quoted request: after the first space, up to the next one.

    NULL when the request has no space.
    """
    inner = F.regexp_replace(F.regexp_replace(F.col(request), '^"', ""), '"$', "")
    return F.when(inner.contains(" "), F.regexp_extract(inner, "^[^ ]* ([^ ]*)", 1))


# ---------------------------------------------------------------------------
# Reports over parsed requests
# ---------------------------------------------------------------------------


def request_count(log: DataFrame) -> DataFrame:
    """Number of well-formed requests."""
    return log.agg(F.count(F.lit(1)).alias("n"))


def requests_by_method(log: DataFrame, method: str = "POST", n: int = 10) -> DataFrame:
    """The first ``n`` requests (smallest line_id) whose method is exactly ``method``."""
    return (
        log.where(F.col("method") == F.lit(method))
        .orderBy("line_id")
        .limit(n)
        .select("line_id", "host", "request")
    )


def distinct_hosts(log: DataFrame) -> DataFrame:
    """Number of distinct hosts (exact strings)."""
    return log.agg(F.count_distinct("host").alias("n"))


def approx_distinct_hosts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts; deterministic for the same input."""
    return log.agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("estimate"))


def host_counts(log: DataFrame) -> DataFrame:
    """Requests per host."""
    return log.groupBy("host").agg(F.count(F.lit(1)).alias("n"))


def top_hosts(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most requests; ties by host."""
    ranked = top_k(host_counts(log), [F.col("n").desc(), F.col("host").asc()], k)
    return ranked.select("rank", "host", "n")


def method_counts(log: DataFrame, methods: tuple[str, ...] = ("GET", "POST")) -> DataFrame:
    """One row per listed method with its exact-match count, zero included; one pass."""
    counts = log.agg(
        *[F.count_if(F.col("method") == F.lit(m)).alias(f"_m{i}") for i, m in enumerate(methods)]
    )
    pairs = F.array(
        *[F.struct(F.lit(m).alias("method"), F.col(f"_m{i}").alias("n")) for i, m in enumerate(methods)]
    )
    return counts.select(F.inline(pairs))


def status_distribution(log: DataFrame) -> DataFrame:
    """Requests per status text, most frequent first."""
    return (
        log.groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("status").asc())
    )


def bytes_by_host(log: DataFrame) -> DataFrame:
    """Requests and bytes served per host (NULL bytes skipped)."""
    return log.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes")
    )


def top_paths(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths; ties by path."""
    paths = log.select(request_path().alias("path")).where(F.col("path").isNotNull())
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("path").asc()], k).select("rank", "path", "n")


def daily_status_counts(log: DataFrame) -> DataFrame:
    """Requests per date and status."""
    return (
        log.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def method_status_grid(log: DataFrame) -> DataFrame:
    """Counts for every (method, status) pair of the observed methods and statuses, 0 included.

    The status list is a scalar subquery evaluated once; each method row
    expands it, so the grid is exactly |methods| x |statuses| rows.
    """
    counts = log.groupBy("method", "status").agg(F.count(F.lit(1)).alias("n"))
    statuses = counts.select(F.array_sort(F.collect_set("status"))).scalar()
    methods = counts.select("method").distinct()
    grid = methods.select("method", F.explode(statuses).alias("status"))
    return grid.join(counts, ["method", "status"], "left").select(
        "method", "status", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def new_hosts_by_day(log: DataFrame) -> DataFrame:
    """Per day: distinct active hosts, and hosts whose first request falls on that day."""
    stamped = log.where(F.col("ts").isNotNull()).select("host", F.to_date("ts").alias("day"))
    active = stamped.groupBy("day").agg(F.count_distinct("host").alias("n_hosts"))
    first = (
        stamped.groupBy("host")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_new_hosts"))
    )
    return active.join(first, "day", "left").select(
        "day", "n_hosts", F.coalesce(F.col("n_new_hosts"), F.lit(0)).cast("bigint").alias("n_new_hosts")
    )


def hosts_with_methods(log: DataFrame, methods: tuple[str, ...] = ("GET", "POST")) -> DataFrame:
    """Hosts with at least one request of every listed method."""
    flags = [F.bool_or(F.col("method") == F.lit(m)).alias(f"_m{i}") for i, m in enumerate(methods)]
    cond = F.lit(True)
    for i in range(len(methods)):
        cond = cond & F.col(f"_m{i}")
    return log.groupBy("host").agg(*flags).where(cond).select("host")


def hosts_without_success(log: DataFrame) -> DataFrame:
    """Hosts with a '404' but never a '200', with their number of '404' rows."""
    per_host = log.groupBy("host").agg(
        F.count_if(F.col("status") == "404").alias("n_404"),
        F.bool_or(F.col("status") == "200").alias("_ok"),
    )
    return per_host.where((F.col("n_404") > 0) & ~F.col("_ok")).select("host", "n_404")


def error_share_by_day(log: DataFrame) -> DataFrame:
    """Per date: requests, 4xx/5xx responses and their share."""
    is_error = F.substring("status", 1, 1).isin("4", "5")
    return (
        log.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_error).alias("n_error"))
        .withColumn("error_share", F.col("n_error") / F.col("n"))
    )


def host_status_sets(log: DataFrame) -> DataFrame:
    """Per host: the sorted set of status texts it received."""
    return collect_by_key(log, ["host"], "status", out="statuses", distinct=True)


def numbered_requests(log: DataFrame) -> DataFrame:
    """Requests numbered 0.. in line_id order with no gaps."""
    return with_index(log.select("line_id"), "line_id").select("row_index", "line_id")


def sample_requests(log: DataFrame, fraction: float = 0.8, seed: int = 2) -> DataFrame:
    """Sample with replacement; each request appears Poisson(fraction) times."""
    cols = log.select("line_id", "host", "request", "status")
    return sample_with_replacement(cols, fraction, seed, ["line_id"])


def sample_hosts(log: DataFrame, n: int = 100, seed: int = 1) -> DataFrame:
    """A seeded sample of exactly ``n`` distinct hosts, each equally likely."""
    return sample_distinct(log, "host", n, seed)


def hourly_requests(log: DataFrame) -> DataFrame:
    """Requests, hosts, days and mean requests per day by hour, weekdays against weekends."""
    stamped = log.where(F.col("ts").isNotNull())
    grouped = stamped.groupBy(
        F.dayofweek("ts").isin(1, 7).alias("is_weekend"), F.hour("ts").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("host").alias("n_hosts"),
        F.count_distinct(F.to_date("ts")).alias("days"),
    )
    return grouped.withColumn("mean_per_day", F.col("n") / F.col("days"))


def late_requests(log: DataFrame) -> DataFrame:
    """Requests whose timestamp is older than the newest one logged before them."""
    stamped = log.where(F.col("ts").isNotNull()).select("line_id", "ts")
    seen = max_before(stamped, "line_id", "ts", "max_seen_ts")
    late = seen.where(F.col("ts") < F.col("max_seen_ts"))
    return late.select(
        "line_id",
        "ts",
        "max_seen_ts",
        whole_units_between(F.col("ts"), F.col("max_seen_ts"), 1).alias("lateness_seconds"),
    )


def host_request_gaps(log: DataFrame) -> DataFrame:
    """Per host: requests with a timestamp and the longest pause between consecutive ones.

    The pause is in whole seconds with its start and end; ties go to the
    earliest pause; NULL for a host with a single timed request.
    """
    gap = whole_units_between(F.col("prev_ts"), F.col("ts"), 1)
    # one exact number ordering pauses by length, then by earliest start (start in
    # microseconds stays below 10^20 in magnitude), so the pick is a hash aggregation
    start_us = epoch_micros(F.col("prev_ts")).cast("decimal(38,0)")
    rank = gap.cast("decimal(38,0)") * F.lit(Decimal(10**20)).cast("decimal(38,0)") - start_us
    pairs = consecutive_pairs(log, ["host"], "ts").select(
        "host", "prev_ts", "ts", gap.alias("_gap"), rank.cast("decimal(38,0)").alias("_rank")
    )
    longest = pairs.groupBy("host").agg(
        F.max("_gap").alias("longest_gap_seconds"),
        F.max_by("prev_ts", "_rank").alias("gap_start"),
        F.max_by("ts", "_rank").alias("gap_end"),
    )
    counts = log.where(F.col("ts").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(longest, "host", "left").select(
        "host", "requests", F.col("longest_gap_seconds").cast("bigint"), "gap_start", "gap_end"
    )


def visitor_sessions(log: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Visits of each host: runs of requests without a pause of more than ``timeout_minutes``.

    Requests within the same ``timeout_minutes`` of the clock can't be further
    apart than that, so each host's requests are first summed up per such slot,
    partially in each task; only these slots are put in order to find the pauses
    between them.  Requests without a timestamp belong to no visit.
    """
    micros = timeout_minutes * 60_000_000
    order = F.struct("ts", "line_id")
    slots = (
        log.where(F.col("ts").isNotNull())
        .groupBy("host", F.floor(epoch_micros(F.col("ts")) / F.lit(micros)).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.substring("status", 1, 1).isin("4", "5")).alias("errors"),
            F.sum("bytes").alias("bytes"),
            F.min_by("request", order).alias("entry"),
            F.max_by("request", order).alias("exit"),
        )
    )
    by_time = Window.partitionBy("host").orderBy("slot")
    pause = epoch_micros(F.col("first_ts")) - epoch_micros(F.lag("last_ts").over(by_time))
    begins = slots.withColumn("begins", F.when(pause <= micros, 0).otherwise(1))
    return (
        begins.withColumn("session_no", F.sum("begins").over(by_time))
        .groupBy("host", "session_no")
        .agg(
            F.min("first_ts").alias("start_ts"),
            F.max("last_ts").alias("end_ts"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.sum("bytes").alias("total_bytes"),
            F.min_by("entry", "slot").alias("entry_request"),
            F.max_by("exit", "slot").alias("exit_request"),
        )
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Raw line texts occurring at least twice, with count and first line_id."""
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"))
        .where(F.col("n") >= 2)
    )


def access_log_report(log: DataFrame, k: int = 10) -> DataFrame:
    """Requests, distinct hosts, top hosts, GET/POST counts and status counts as one table.

    All sections come from one aggregation by (host, method, status), so the
    log is scanned and shuffled once.
    """
    combos = log.groupBy("host", "method", "status").agg(F.count(F.lit(1)).alias("n"))
    hosts = combos.groupBy("host").agg(F.sum("n").alias("n"))
    schema_cols = ["section", "rank", "item", "n"]

    totals = hosts.agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("distinct"))
    totals_rows = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("requests").alias("section"), F.lit(1).alias("rank"),
                         F.lit(None).cast("string").alias("item"), F.coalesce("requests", F.lit(0)).cast("bigint").alias("n")),
                F.struct(F.lit("distinct_hosts").alias("section"), F.lit(1).alias("rank"),
                         F.lit(None).cast("string").alias("item"), F.col("distinct").cast("bigint").alias("n")),
            )
        )
    )
    top = top_k(hosts, [F.col("n").desc(), F.col("host").asc()], k).select(
        F.lit("top_hosts").alias("section"), "rank", F.col("host").alias("item"), "n"
    )
    by_method = combos.agg(
        F.coalesce(F.sum(F.when(F.col("method") == "GET", F.col("n"))), F.lit(0)).alias("get"),
        F.coalesce(F.sum(F.when(F.col("method") == "POST", F.col("n"))), F.lit(0)).alias("post"),
    )
    methods = by_method.select(
        F.inline(
            F.array(
                F.struct(F.lit("methods").alias("section"), F.lit(1).alias("rank"), F.lit("GET").alias("item"), F.col("get").cast("bigint").alias("n")),
                F.struct(F.lit("methods").alias("section"), F.lit(2).alias("rank"), F.lit("POST").alias("item"), F.col("post").cast("bigint").alias("n")),
            )
        )
    )
    statuses = combos.groupBy("status").agg(F.sum("n").alias("n"))
    status_rows = statuses.select(
        F.lit("status").alias("section"),
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("status").asc())).alias("rank"),
        F.col("status").alias("item"),
        "n",
    )
    parts = [totals_rows, top, methods, status_rows]
    out = parts[0].select(*schema_cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*schema_cols))
    return out.select(
        "section", F.col("rank").cast("int").alias("rank"), "item", F.col("n").cast("bigint").alias("n")
    )


# ---------------------------------------------------------------------------
# Job entry points: (spark, base_dir) -> DataFrame
# ---------------------------------------------------------------------------


def load_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed requests of the ``weblog_lines`` landing table below ``base_dir``."""
    return parse_access_log(read_raw(spark, base_dir, "weblog_lines"))


def ingest_access_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the access log, quarantine malformed lines and store requests by day.

    A rerun replaces both tables.  Returns the stored request table.
    """
    lines = read_raw(spark, base_dir, "weblog_lines")
    overwrite_table(access_log_rejects(lines), source_table_path(spark, base_dir, "quarantine", "weblog_lines"))
    parsed = parse_access_log(lines).withColumn("day", F.to_date("ts"))
    stored = overwrite_table(parsed, source_table_path(spark, base_dir, "access_log"), partition_by=["day"])
    return stored.select(*REQUEST_COLUMNS)


def access_log_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole access-log job: ingest (with quarantine), then the combined report."""
    return access_log_report(ingest_access_log_job(spark, base_dir))


def request_count_job(spark, base_dir):
    """Number of well-formed requests in the access log."""
    return request_count(load_requests(spark, base_dir))


def first_post_requests_job(spark, base_dir):
    """The first ten POST requests in file order."""
    return requests_by_method(load_requests(spark, base_dir), "POST", 10)


def distinct_hosts_job(spark, base_dir):
    """Number of distinct requesting hosts."""
    return distinct_hosts(load_requests(spark, base_dir))


def approx_distinct_hosts_job(spark, base_dir):
    """HyperLogLog estimate of the number of distinct hosts."""
    return approx_distinct_hosts(load_requests(spark, base_dir))


def top_hosts_job(spark, base_dir):
    """The ten busiest hosts."""
    return top_hosts(load_requests(spark, base_dir), 10)


def method_counts_job(spark, base_dir):
    """Number of GET and of POST requests."""
    return method_counts(load_requests(spark, base_dir), ("GET", "POST"))


def status_distribution_job(spark, base_dir):
    """Requests per status code, most frequent first."""
    return status_distribution(load_requests(spark, base_dir))


def bytes_by_host_job(spark, base_dir):
    """Requests and bytes per host."""
    return bytes_by_host(load_requests(spark, base_dir))


def top_paths_job(spark, base_dir):
    """The ten most requested paths."""
    return top_paths(load_requests(spark, base_dir), 10)


def daily_status_counts_job(spark, base_dir):
    """Requests per day and status."""
    return daily_status_counts(load_requests(spark, base_dir))


def method_status_grid_job(spark, base_dir):
    """Request counts for every observed method and status pair, zero included."""
    return method_status_grid(load_requests(spark, base_dir))


def new_hosts_by_day_job(spark, base_dir):
    """Per day: active hosts and hosts seen for the first time."""
    return new_hosts_by_day(load_requests(spark, base_dir))


def hosts_get_and_post_job(spark, base_dir):
    """Hosts that made both GET and POST requests."""
    return hosts_with_methods(load_requests(spark, base_dir), ("GET", "POST"))


def hosts_without_success_job(spark, base_dir):
    """Hosts with 404 responses but no 200."""
    return hosts_without_success(load_requests(spark, base_dir))


def error_share_by_day_job(spark, base_dir):
    """Share of each day's requests ending in an error."""
    return error_share_by_day(load_requests(spark, base_dir))


def host_status_sets_job(spark, base_dir):
    """The set of status codes each host received."""
    return host_status_sets(load_requests(spark, base_dir))


def numbered_log_lines_job(spark, base_dir):
    """Requests numbered from 0 in file order with no gaps."""
    return numbered_requests(load_requests(spark, base_dir))


def sample_log_lines_job(spark, base_dir):
    """Seeded sample with replacement of about eight tenths of the requests."""
    return sample_requests(load_requests(spark, base_dir), 0.8, 2)


def sample_hosts_job(spark, base_dir):
    """A seeded sample of 100 distinct hosts."""
    return sample_hosts(load_requests(spark, base_dir), 100, 1)


def repeated_log_lines_job(spark, base_dir):
    """Raw log lines occurring more than once."""
    return repeated_lines(read_raw(spark, base_dir, "weblog_lines"))


def hourly_requests_job(spark, base_dir):
    """Requests by hour of day, weekdays against weekends."""
    return hourly_requests(load_requests(spark, base_dir))


def host_request_gaps_job(spark, base_dir):
    """Longest pause between consecutive requests of every host."""
    return host_request_gaps(load_requests(spark, base_dir))


def visitor_sessions_job(spark, base_dir):
    """Visits of each host, separated by more than half an hour without a request."""
    return visitor_sessions(load_requests(spark, base_dir))


def late_log_lines_job(spark, base_dir):
    """Requests logged after newer ones, with how late they arrived."""
    return late_requests(load_requests(spark, base_dir))
