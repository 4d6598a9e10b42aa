"""Point-in-time URL filtering against the blocklists and allowlists in effect at fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    lag,
    lead,
    least,
    length,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
    when,
)

from meterhouse.llm import urls
from meterhouse.llm.frames import Workspace, broadcast_if_small, let
from meterhouse.sources.storage import materialize

_VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "listed_since")


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a log of list changes into validity intervals for each entry (SCD Type 2).

    A change has ``list_name``, ``action`` (``block`` or ``allow``), ``pattern`` (a domain with an
    optional path), ``changed_at`` and ``listed`` (true adds the entry, false removes it). Adding
    a listed entry or removing an unlisted one is a no-op. If an addition and a removal share a
    timestamp, the removal takes precedence. Changes with a null field, an unknown action or a
    pattern without a host are ignored.

    Returns ``list_name``, ``action``, the canonical ``pattern``, ``valid_from`` and ``valid_to``
    (exclusive; null while the entry is still active).
    """
    key_columns = ("list_name", "action", "pattern")
    host = urls.host(col("pattern"))
    entry_window = Window.partitionBy(*key_columns).orderBy("valid_from")
    return (
        changes.select(*key_columns, "changed_at", "listed")
        .dropna()
        .filter(col("action").isin("block", "allow") & (host != ""))
        .withColumn("pattern", concat_ws("/", host, _split_path(col("pattern"))))
        .groupBy(*key_columns, col("changed_at").alias("valid_from"))
        .agg(F.min("listed").alias("listed"))
        .withColumn("was_listed", lag("listed", 1, False).over(entry_window))
        .filter("listed != was_listed")
        .withColumn("valid_to", lead("valid_from").over(entry_window))
        .filter("listed")
        .select(*key_columns, "valid_from", "valid_to")
    )


def apply_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the list entries active at its ``fetched_at``.

    An entry covers its domain and subdomains, and its path and subpaths, matching whole labels and
    segments. The entry with the most labels takes precedence, then the one with the most segments.
    Ties go to an allowlist, then to the list whose name sorts last.

    Returns every row, including duplicates, with ``blocked`` and the matched entry's ``list_name``,
    ``pattern`` and ``listed_since`` (null if no entry applies), replacing any columns with those
    names. A null or hostless URL matches nothing. A capture without a timestamp is matched against
    the open-ended entries. Pass narrow rows: they are shuffled unless the verdicts are small enough
    to broadcast.
    """
    with Workspace(captures.sparkSession) as workspace:
        intervals = workspace.store(build_validity_intervals(changes))
        verdicts = materialize(
            _join_active_entries(workspace, captures, intervals), "url-verdicts"
        )
    row_bytes = (
        128 + octet_length("url") + octet_length("pattern") + octet_length("list_name")
    )
    verdicts = broadcast_if_small(verdicts, row_bytes)
    join_condition = (captures["url"] == verdicts["url"]) & (
        captures["fetched_at"].eqNullSafe(verdicts["fetched_at"])
    )
    passthrough_columns = [
        captures[f"`{name}`"]
        for name in captures.columns
        if name.lower() not in _VERDICT_COLUMNS
    ]
    return captures.join(verdicts, join_condition, "left").select(
        *passthrough_columns,
        coalesce(verdicts["blocked"], lit(False)).alias("blocked"),
        *(verdicts[name] for name in _VERDICT_COLUMNS[1:]),
    )


def _join_active_entries(
    workspace: Workspace, captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Match captures to list entries with an as-of join keyed by pattern and day.

    Including the day in the join key spreads a hot host over many tasks. It also limits each capture
    to the intervals that overlap its day, however often the entry was added and removed.
    """
    pattern = col("pattern")
    fetched_at = col("fetched_at")
    max_labels, max_segments = intervals.agg(
        F.max(size(split(urls.host(pattern), r"\."))), F.max(size(_split_path(pattern)))
    ).first()
    listed_patterns = workspace.store(intervals.select("pattern").distinct())
    candidates = workspace.store(
        captures.select("url", "fetched_at")
        .withColumn(
            "pattern",
            explode(
                _generate_covering_patterns(
                    col("url"), max_labels or 1, max_segments or 0
                )
            ),
        )
        .join(
            broadcast_if_small(listed_patterns, 32 + octet_length("pattern")),
            "pattern",
            "semi",
        )
        .withColumn("day", coalesce(to_date(fetched_at), expr("date'9999-12-31'")))
        .distinct()
    )
    day = col("day")
    open_ended = col("valid_to").isNull()
    overlaps_day = (to_date("valid_from") <= day) & (
        open_ended | (day <= to_date("valid_to"))
    )
    pattern_days = workspace.store(candidates.select("pattern", "day").distinct())
    is_active = (col("valid_from") <= fetched_at) & (
        open_ended | (fetched_at < col("valid_to"))
    )
    precedence = struct(
        length(urls.host(pattern)).alias("host_length"),
        length(pattern).alias("length"),
        (col("action") == "allow").alias("allowed"),
        "list_name",
        "pattern",
        col("valid_from").alias("listed_since"),
    )
    return (
        candidates.join(
            pattern_days.join(intervals, "pattern").filter(overlaps_day),
            ["pattern", "day"],
        )
        .filter(when(fetched_at.isNull(), open_ended).otherwise(is_active))
        .groupBy("url", "fetched_at")
        .agg(F.max(precedence).alias("entry"))
        .select("url", "fetched_at", "entry.*")
        .withColumn("blocked", ~col("allowed"))
        .select("url", "fetched_at", *_VERDICT_COLUMNS)
    )


def _split_path(url: Column) -> Column:
    return array_remove(split(urls.path(url), "/"), "")


def _generate_covering_patterns(
    url: Column, max_labels: int, max_segments: int
) -> Column:
    """Generate every pattern that covers the URL, up to ``max_labels`` and ``max_segments``."""

    def build_suffixes(labels: Column) -> Column:
        lengths = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(lengths, lambda n: array_join(F.slice(labels, -n, n), "."))

    def build_domains(host: Column) -> Column:
        suffixes = let(split(host, r"\."), build_suffixes)
        return when(urls.is_ip_address(host), array(host)).otherwise(suffixes)

    def build_patterns(segments: Column) -> Column:
        depths = sequence(lit(0), least(size(segments), lit(max_segments)))
        prefixes = transform(depths, lambda n: F.slice(segments, 1, n))
        return transform(
            let(urls.host(url), build_domains),
            lambda domain: transform(
                prefixes, lambda prefix: concat_ws("/", domain, prefix)
            ),
        )

    return when(url.isNotNull(), flatten(let(_split_path(url), build_patterns)))
