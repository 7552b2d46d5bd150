"""Point-in-time filtering of captured URLs against blocklists and allowlists.

A list is a table of timestamped entries ``pattern, action, listed_at, expires_at``. A pattern is a
domain, which also matches its subdomains, optionally followed by complete path segments:
``example.org`` or ``example.org/forum/spam``. The action is ``block``, ``allow``, or ``remove`` to
delist the pattern. This module uses only Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    expr,
    flatten,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    shiftright,
    size,
    split,
    struct,
    timestamp_micros,
    transform,
    trim,
    unix_micros,
    when,
)

from farflung.llm.frames import with_row_struct
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import lookup_join

# Captures the host and path of a URL. Scheme, user info, port, query and fragment are optional.
_URL = (
    r"^\s*(?:(?:[a-zA-Z][\w+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)
_MAX_TIMESTAMP_MICROS = 1 << 60
# The cell size grows by this many bits from one time grid level to the next.
_GRID_BITS = 4


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host without user info, port, wildcard or outer dots; empty if none."""
    return btrim(lower(regexp_extract(url, _URL, 1)), lit("*."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's validity interval as ``pattern, action, valid_from, valid_to``.

    An entry is valid from ``listed_at`` until it expires or the next entry for its pattern is
    listed. ``valid_to`` is exclusive, and null if neither happens. For entries with the same
    timestamp, the precedence is ``block``, ``allow``, ``remove``, with ties broken by the latest
    expiry. Entries without a host, a timestamp or one of these three actions are ignored.
    """
    actions = lit(["remove", "allow", "block"])
    expiry = coalesce(_to_micros("expires_at"), lit(_MAX_TIMESTAMP_MICROS))
    priority = array_position(actions, lower(trim("action"))).cast("int")
    changes = (
        entries.where(
            (extract_host("pattern") != "")
            & col("listed_at").isNotNull()
            & (priority > 0)
        )
        .groupBy(
            concat_ws("/", extract_host("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            _to_micros("listed_at").alias("start"),
        )
        .agg(
            F.max(struct(priority.alias("strength"), expiry.alias("expiry"))).alias(
                "entry"
            )
        )
        # Partition the window by periods of about a day to limit skew from frequent patterns.
        .withColumn("period", shiftright("start", 36))
    )
    periods = changes.groupBy("pattern", "period").agg(F.min("start").alias("start"))
    next_period = lead("start").over(Window.partitionBy("pattern").orderBy("start"))
    periods = periods.select("pattern", "period", next_period.alias("next_period"))
    next_change = lead("start").over(
        Window.partitionBy("pattern", "period").orderBy("start")
    )
    return (
        changes.join(periods, ["pattern", "period"])
        .withColumn("end", least("entry.expiry", next_change, "next_period"))
        .withColumn("action", element_at(actions, col("entry.strength")))
        .where((col("action") != "remove") & (col("start") < col("end")))
        .select(
            "pattern",
            "action",
            timestamp_micros("start").alias("valid_from"),
            timestamp_micros(nullif("end", lit(_MAX_TIMESTAMP_MICROS))).alias(
                "valid_to"
            ),
        )
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching entry to each capture (``url, fetched_at``).

    The most specific entry valid at fetch time applies: longest domain, then longest path. Its
    ``pattern``, ``action``, ``valid_from`` and ``valid_to`` are added. If nothing matches, e.g. for
    a null URL or timestamp, they are null and the capture is not blocked. Hosts are
    case-insensitive and paths are case-sensitive. All rows, including duplicates, and all columns
    are preserved, except that the new columns overwrite any with the same name.
    """
    intervals = snapshot(
        _bin_intervals(validity_intervals(entries)),
        labels=F.max(regexp_count(extract_host("pattern"), lit(r"\."))) + 1,
        segments=F.max(regexp_count("pattern", lit("/"))),
    )
    grids = snapshot(
        intervals.df.groupBy("pattern").agg(collect_set("grid").alias("grids"))
    )
    rows = with_row_struct(captures, "url", _to_micros("fetched_at").alias("time"))

    max_depths = intervals.metrics["labels"] or 1, intervals.metrics["segments"] or 0
    candidates = rows.select(
        "url", "time", posexplode(_candidate_patterns("url", *max_depths))
    )
    candidates = (
        lookup_join(
            candidates.toDF("url", "time", "specificity", "pattern"), grids, ["pattern"]
        )
        .withColumn("grid", explode("grids"))
        .withColumn("cell", expr("time >> grid"))
    )
    entry = struct("specificity", "pattern", "action", "valid_from", "valid_to")
    best_matches = (
        lookup_join(candidates, intervals, ["pattern", "grid", "cell"])
        .where((col("start") <= col("time")) & (col("time") < col("end")))
        .groupBy("url", "time")
        .agg(F.max(entry).alias("entry"))
    )
    new_cols = {
        "blocked": col("entry.action").eqNullSafe("block"),
        **{
            name: col("entry")[name]
            for name in ("pattern", "action", "valid_from", "valid_to")
        },
    }
    input_cols = {name: col("row")[name] for name in captures.drop(*new_cols).columns}
    joined = lookup_join(rows, snapshot(best_matches), ["url", "time"], "left")
    return joined.select(
        *(column.alias(name) for name, column in (input_cols | new_cols).items())
    )


def _to_micros(column: str) -> Column:
    return unix_micros(col(column).cast("timestamp"))


def _path_segments(url: str) -> Column:
    return array_remove(split(regexp_extract(url, _URL, 2), "/"), "")


def _candidate_patterns(url: str, max_labels: int, max_segments: int) -> Column:
    """Return the patterns matching a URL, least specific first, up to the given maximum depths."""
    segments = _path_segments(url)
    paths = transform(
        sequence(lit(0), least(size(segments), lit(max_segments))),
        lambda n: F.slice(segments, 1, n),
    )
    domains = transform(
        sequence(lit(1), lit(max_labels)),
        lambda n: call_function("substring_index", extract_host(url), lit("."), -n),
    )
    patterns_by_domain = transform(
        array_distinct(domains),
        lambda domain: transform(paths, lambda path: concat_ws("/", domain, path)),
    )
    return when(col(url).isNotNull(), flatten(patterns_by_domain))


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Bin each interval into the finest time grid whose cell size is at least its duration.

    Each interval then spans at most two cells, and each cell holds few intervals per pattern. This
    turns the as-of join into an equi-join that scales linearly, however long a pattern's history.
    """
    end = coalesce(_to_micros("valid_to"), lit(_MAX_TIMESTAMP_MICROS))
    n_bits = length(F.bin(col("end") - col("start")))
    grid = least(ceil(n_bits / _GRID_BITS) * _GRID_BITS, lit(63)).cast("int")
    return (
        intervals.withColumns({"start": _to_micros("valid_from"), "end": end})
        .withColumn("grid", grid)
        .withColumn("cell", explode(expr("sequence(start >> grid, (end - 1) >> grid)")))
    )
