"""Match trips without a natural key: deduplication, fare reversals and reissue diffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleansing import BOUNDARY_RULES, TripRules
from farebox.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from farebox.operators.ordering import with_position
from farebox.schemas import DROPOFF, PICKUP, TRIP_COLUMNS
from farebox.session import checkpoint

_RIDE_KEY = ("vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid")


def _duplicate_digests(df: DataFrame) -> DataFrame:
    """Return each duplicated ``digest`` with its row ``count``. Only digests are shuffled."""
    return df.groupBy("digest").count().filter("count > 1")


def find_match_candidates(raw: DataFrame) -> DataFrame:
    """Return the small subset of rows that may be part of a duplicate or reversal pair."""
    hashed = raw.withColumn(
        "digest", F.xxhash64(*_RIDE_KEY, F.abs("fare_amount"), F.abs("total_amount"))
    )
    return join_lookup(
        hashed, _duplicate_digests(hashed), ["digest"], "record_id"
    ).select(raw.columns)


def aggregate_duplicates(raw: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_trips`, but for input where most rows have duplicates.

    Uses a single aggregation with a map-side combine, so heavily duplicated trips are reduced
    before the shuffle.
    """
    # The leading hash lets the sort behind this aggregation compare one number, not 20 columns.
    group_cols = [F.xxhash64(*TRIP_COLUMNS), *TRIP_COLUMNS]
    return (
        raw.groupBy(*group_cols)
        .agg(
            F.min(F.struct("record_id", "source_month")).alias("first"),
            F.count("*").alias("copies"),
            F.size(F.collect_set("source_month")).cast("bigint").alias("months_seen"),
        )
        .select("first.*", *TRIP_COLUMNS, "copies", "months_seen")
    )


def deduplicate_trips(
    raw: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Deduplicate on all twenty trip columns (null-safe), keeping the lowest ``record_id``.

    Adds the ``copies`` and ``months_seen`` counts. Rows with a unique hash pass straight through,
    and only the rest are compared column by column. With more than ``broadcast_rows`` duplicate
    hashes, splitting the input would itself need a full shuffle, so all rows are compared.
    """
    hashed = raw.withColumn("digest", F.xxhash64(*TRIP_COLUMNS))
    duplicate_digests = checkpoint(_duplicate_digests(hashed))
    if duplicate_digests.count() > broadcast_rows:
        return aggregate_duplicates(raw)
    unique_rows, candidates = (
        hashed.join(F.broadcast(duplicate_digests), "digest", how)
        for how in ("anti", "semi")
    )
    count_exprs = ["1L AS copies", "1L AS months_seen"]
    unique_trips = unique_rows.selectExpr(
        "record_id", "source_month", *TRIP_COLUMNS, *count_exprs
    )
    return unique_trips.unionByName(aggregate_duplicates(candidates))


def match_reversals(raw: DataFrame, rules: TripRules = BOUNDARY_RULES) -> DataFrame:
    """Return one row per reversal, with the original trip it cancels, if any.

    A reversal repeats a ride with fare and total negated. With multiple matches, the k-th reversal
    by ``record_id`` is paired with the k-th original, so no original is used twice. A single
    reversal matches the first original; rows are numbered only for rides reversed more than once.
    """
    ride_sql = f"struct({', '.join(_RIDE_KEY)}, abs(fare_amount) AS fare, abs(total_amount) AS total)"
    is_reversal = "fare_amount < 0 AND total_amount < 0"
    has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in _RIDE_KEY)
    charges = (
        raw.filter(
            f"{is_reversal} OR fare_amount > 0 AND total_amount > 0 AND {has_complete_key}"
        )
        .withColumn("trip_minutes", rules.trip_minutes())
        .withColumn("is_clean", rules.verdict().eqNullSafe(True))
        .selectExpr(
            "record_id", "is_clean", f"{ride_sql} AS ride", f"{is_reversal} AS reverses"
        )
    )
    reversal_counts = charges.filter("reverses").groupBy("ride").count()
    candidates = checkpoint(
        join_lookup(charges, reversal_counts, ["ride"], "record_id")
    )
    single_reversal_rows = candidates.filter("count = 1").withColumn("turn", F.lit(0))
    multi_reversal_rows = with_position(
        candidates.filter("count > 1"), ["ride", "reverses"], "record_id", "turn"
    )
    return (
        single_reversal_rows.unionByName(multi_reversal_rows)
        .groupBy("ride", "turn")
        .agg(
            F.expr("min(record_id) FILTER (WHERE reverses) AS reversal_id"),
            F.expr("min(record_id) FILTER (WHERE NOT reverses) AS original_id"),
            F.expr(
                "min_by(is_clean, record_id) FILTER (WHERE NOT reverses) AS original_is_clean"
            ),
        )
        .filter("reversal_id IS NOT NULL")
        .selectExpr(
            "reversal_id", "original_id", "ride.total AS refund", "original_is_clean"
        )
    )


def diff_reissued_trips(current: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the rows ``removed`` or ``added`` in reissued months, labelled by ``change_kind``.

    Identical rows are paired across versions in ``record_id`` order, and unmatched rows are
    reported. Row counts resolve nearly every trip: if they differ by one, the last duplicate in
    the version with more rows is unmatched. Row numbering is only needed for larger differences.
    """
    months = [
        row.source_month for row in reissued.select("source_month").distinct().collect()
    ]
    trip_sql = f"struct(source_month, {', '.join(TRIP_COLUMNS)}) AS trip"
    old_trips = current.filter(F.col("source_month").isin(months))
    combined = old_trips.selectExpr("record_id", trip_sql, "-1 AS side").unionByName(
        reissued.selectExpr("record_id", trip_sql, "1 AS side")
    )
    count_diffs = checkpoint(
        combined.groupBy("trip")
        .agg(
            F.sum("side").alias("surplus"),
            F.expr("least(count_if(side < 0), count_if(side > 0)) AS pairs"),
            F.expr("max(record_id) FILTER (WHERE side < 0) AS last_old"),
            F.expr("max(record_id) FILTER (WHERE side > 0) AS last_new"),
        )
        .filter("surplus <> 0")
        .withColumn("side", F.expr("if(surplus > 0, 1, -1)"))
    )
    unmatched = count_diffs.filter("abs(surplus) = 1").selectExpr(
        "if(side > 0, last_new, last_old) AS record_id", "trip", "side"
    )
    multi_row_diffs = count_diffs.filter("abs(surplus) > 1").select(
        "trip", "side", "pairs"
    )
    if not multi_row_diffs.isEmpty():
        duplicates = checkpoint(
            join_lookup(combined, multi_row_diffs, ["trip", "side"], "record_id")
        )
        surplus_rows = with_position(duplicates, ["trip"], "record_id").filter(
            "row_position >= pairs"
        )
        unmatched = unmatched.unionByName(surplus_rows.select(*unmatched.columns))
    return unmatched.selectExpr(
        "if(side > 0, 'added', 'removed') AS change_kind", "record_id", "trip.*"
    )
